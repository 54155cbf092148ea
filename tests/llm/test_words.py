"""Word-wise encoding gives the same ids as encoding the whole text."""

from __future__ import annotations

import json
import random
from array import array

import pytest
from tokenizers import Tokenizer

from sendwatch.llm.words import LetterWords, WordEncoder, _folded, library_encoder, library_tokenizer, pieces_of

PARTS = ["a", "b", "The", " ", "\n", "  ", "\t", "'s", "1", "23", ".", " ", "é", "é", "\x1f", "\x1c", "漢", "<|endoftext|>", "Σ", "\r\n"]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids_as_the_library(tokenizer_dir, odd_texts, file):
    with open(f"{tokenizer_dir}/{file}", encoding="utf-8") as f:
        definition = f.read()
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    pick = random.Random(5)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 14))) for _ in range(3000)] + [t or "" for t in odd_texts]
    expected = [array("I", whole.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    encoder = library_encoder(definition)
    assert encoder.encode_many(texts) == expected
    assert [encoder.encode(t) for t in texts] == expected


def test_memory_is_bounded_and_results_are_not_affected():
    encoder = WordEncoder(lambda words: ([len(w)] for w in words), capacity=10)
    texts = [" ".join(f"w{i * j}" for i in range(9)) for j in range(20)]
    for text in texts:
        assert encoder.encode(text) == array("I", [len(p) for p in pieces_of(text)]).tobytes()
        assert len(encoder.known) <= 10


def test_accented_words_are_encoded_in_bulk(tokenizer_dir):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as f:
        definition = f.read()
    model = json.loads(definition)["model"]
    library = library_tokenizer(definition, special_as_text=True)
    left_over = []

    def encode_all(strings):
        left_over.extend(strings)
        return [e.ids for e in library.encode_batch_fast(strings, add_special_tokens=False)]

    strings = [" Straße", "été,", "\nÉTÉ", " ñandú!!", " groß", "àÿ", " l'été", " naïve", "Ý", " 12"]
    packed = _folded(strings, encode_all, LetterWords(model["vocab"], model["end_of_word_suffix"]))
    want = [e.ids for e in library.encode_batch_fast(strings, add_special_tokens=False)]
    assert [array("I", p).tolist() for p in packed] == want
    assert sorted(left_over) == sorted(["àÿ", " l'été", " 12", ",", "!!"])
