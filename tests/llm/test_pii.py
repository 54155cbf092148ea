"""Personal data: exact patterns, the tagger's gradients and accuracy, and redaction. All data is made up."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest

from sendwatch.llm import pii, pii_training


def by_regex(text: str) -> list:
    """The patterns as plain regular expressions, each with its check."""
    card = lambda t: 14 <= len(pii.digits_of(t)) <= 19 and pii.luhn(pii.digits_of(t))
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", card),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 10 <= len(pii.digits_of(t)) <= 15),
    }
    found = [(*m.span(), k) for k, (p, check) in rules.items() for m in re.finditer(p, text) if check(m[0])]
    return sorted(found, key=lambda s: (s[0], pii.KINDS.index(s[2])))


@pytest.fixture(scope="module")
def examples():
    return pii_training.labelled_examples(["Some plain words, and others.", "Der Text geht weiter: ja"], 4500, seed=3)


@pytest.fixture(scope="module")
def tagger(examples):
    return pii_training.train(examples[:4000])


def test_patterns(examples):
    draw = np.random.default_rng(1)
    marks = ["1", "22", "256", ".", "@", "a", "b-c", " ", "+", "(", ")", "-", "_", "%", "4111111111111111", "+1 555 123 4567", "\n", "é"]
    texts = ["".join(draw.choice(marks, draw.integers(0, 16))) for _ in range(20_000)] + [t for t, _ in examples]
    texts += ["a@b.com_x@y.org", "1.2.3.4.5.6.7.8", "٣.1.2.3.4", "7" * 5000 + ".1.1.1"]
    for text in texts:
        if len(text) < 4000:
            assert pii.pattern_spans(text) == by_regex(text), text
        else:
            assert pii.pattern_spans(text) == []


def test_long_texts_stay_linear():
    for part in ("7", "a", "@", "a@", "1.", "+1 ", "a.", "(", "1 "):
        pii.pattern_spans(part * 200_000)


def test_gradients(examples):
    tagger = pii_training.Tagger.fresh(3, seed=2)
    for name in ("inputs", "recurrent", "outputs"):
        setattr(tagger, name, [w.astype("f8") for w in getattr(tagger, name)])
    tagger.bias, tagger.transitions = tagger.bias.astype("f8"), np.random.default_rng(0).normal(size=(5, 5))
    codes, tags = (a[:6, :40].T for a in pii_training._arrays(examples))
    _, found = pii_training.gradients(tagger, codes, tags)
    draw = np.random.default_rng(5)
    for weight, gradient in zip(tagger.weights(), found):
        for _ in range(4):
            at = tuple(draw.integers(0, n) for n in weight.shape)
            losses = []
            for change in (1e-4, -2e-4):
                weight[at] += change
                losses.append(pii_training.gradients(tagger, codes, tags)[0])
            weight[at] += 1e-4
            assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-2, abs=1e-4)


def test_skipped_windows_hold_nothing(tagger, examples):
    codes = pii_training._arrays(examples)[0].T
    scores = tagger.emissions(np.ascontiguousarray(codes))
    assert np.array_equal(tagger.decode(codes), tagger._viterbi(scores))


def test_held_out_accuracy(tagger, examples):
    held_out = examples[4000:]
    labelled = found_right = missed_by_patterns = added = wrong = 0
    for (_, spans), (base, every) in zip(held_out, pii.find_spans(tagger, [t for t, _ in held_out])):
        labelled += len(spans)
        found_right += sum(s in every for s in spans)
        missed_by_patterns += sum(s not in base for s in spans)
        added += sum(s in every and s not in base for s in spans)
        wrong += sum(s not in spans for s in every)
        assert set(base) <= set(every)
    assert found_right > 0.8 * labelled and added > 0.5 * missed_by_patterns
    assert wrong < 0.05 * len(held_out)


def test_windows_make_no_difference(tagger):
    data = "call (799) 555-3729 now "
    text = "plain words here " * 60
    for shift in range(0, 260, 13):
        whole = text[:shift] + " " + data + text
        ((_, spans),) = pii.find_spans(tagger, [whole])
        assert [whole[a:b] for a, b, _ in spans] == ["(799) 555-3729"]


def test_documents(odd_documents, no_documents, tagger):
    rows = pii.with_personal_data(odd_documents, tagger, name="ids").collect()
    assert len(rows) == odd_documents.count() and not any(r[-1].spans for r in rows)
    assert pii.with_personal_data(no_documents, tagger).count() == 0
    redacted = pii.with_redacted(odd_documents, tagger).collect()
    assert all(r.redacted == r.text for r in redacted)


def test_redaction(tagger):
    text = "Mail jo@mail.example or +1 555 123 4567."
    ((_, spans),) = pii.find_spans(tagger, [text])
    assert pii.redact(text, spans) == "Mail [email] or [phone]."
    assert pii.redact("abcdef", [(1, 4, "ip"), (2, 5, "card")]) == "a[ip]f"


def test_document_personal_data(spark, tiny):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = pii.document_personal_data(spark, tiny).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        base = by_regex(texts[row.doc_id])
        written = [f"{kind}:{start}:{end}" for start, end, kind in base]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s[2] == k for s in base) for k in pii.KINDS)
        assert row.base_sha256 == sha256(",".join(written).encode()).hexdigest()
        spans = [s.split(":") for s in row.spans.split(",") if s]
        assert set(written) <= {":".join(s) for s in spans}
        assert spans == sorted(spans, key=lambda s: (int(s[1]), pii.KINDS.index(s[0])))
