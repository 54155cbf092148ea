"""Training of the personal-data tagger: labelled examples, gradients of the LSTM and CRF, and Adam.

Examples are pieces of real text into which made-up personal data is written, in usual and unusual
spellings, so that every label is known. Lookalikes (dates, versions, prices, book numbers, hashes)
are written in without a label.
"""

from __future__ import annotations

import random

import numpy as np

from sendwatch.llm.pii import KINDS, N_CODES, N_TAGS, Tagger, codes_of, luhn, pattern_spans

LENGTH = 96
Example = tuple[str, list[tuple[int, int, str]]]


def _digits(pick: random.Random, n: int) -> str:
    return "".join(pick.choices("0123456789", k=n))


def _word(pick: random.Random) -> str:
    return "".join(pick.choices("abcdefghijklmnoprstuvwyz", k=pick.randint(2, 9)))


def made_up(kind: str, pick: random.Random) -> str:
    """Invented personal data of a kind, in a random spelling."""
    if kind == "email":
        name = pick.choice(["", _word(pick) + pick.choice("._-")]) + _word(pick) + pick.choice(["", _digits(pick, 2)])
        host = ".".join(_word(pick) for _ in range(pick.randint(1, 2)))
        return name + pick.choice(["@", "@", "@", " @ "]) + host + "." + pick.choice(["com", "org", "example", "de", "fr"])
    if kind == "ip":
        return pick.choice([".", ".", "[.]", " . "]).join(str(pick.randint(0, 255)) for _ in range(4))
    if kind == "card":
        body = _digits(pick, 15)
        number = next(body + d for d in "0123456789" if luhn(body + d))
        return pick.choice(["", "", " ", "-", ".", "  "]).join(number[i : i + 4] for i in range(0, 16, 4))
    area, first, last = _digits(pick, 3), _digits(pick, 3), _digits(pick, 4)
    spellings = [f"+1 ({area}) {first}-{last}", f"+{_digits(pick, 2)} {area} {first}{last}", f"({area}) {first}-{last}"]
    return pick.choice([*spellings, f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"00{_digits(pick, 2)} {area} {first} {last}"])


def lookalike(pick: random.Random) -> str:
    """Something that resembles personal data and is none."""
    d = lambda n: _digits(pick, n)
    forms = [f"20{d(2)}-0{d(1)}-1{d(1)} 1{d(1)}:{d(2)}:{d(2)}", f"v{d(1)}.{d(1)}.{d(2)}", f"{d(2)},{d(3)}.{d(2)}", d(pick.randint(1, 12))]
    forms += [f"978-{d(1)}-{d(2)}-{d(6)}-{d(1)}", "".join(pick.choices("0123456789abcdef", k=40)), f"@{_word(pick)}", f"{d(2)}.{d(2)}.20{d(2)}"]
    return pick.choice(forms)


def labelled_examples(background: list[str], n: int = 4000, seed: int = 1) -> list[Example]:
    """``n`` texts with their spans; the pieces of background are used in turn."""
    pick = random.Random(seed)
    found = []
    for i in range(n):
        text = background[i % len(background)] if background else " ".join(_word(pick) for _ in range(12))
        cut = pick.randint(0, len(text))
        before, after = text[:cut][-pick.randint(1, 50) :], text[cut:]
        before += pick.choice([" ", " ", "\n", ": ", "(", ""]) if not before[-1:].isalnum() else " "
        after = pick.choice([" ", " ", ". ", ", ", "\n", ")", "### "]) + after
        kind = pick.choice([*KINDS, None, None])
        written = made_up(kind, pick) if kind else lookalike(pick)
        spans = [(a, b, k) for a, b, k in pattern_spans(before)] + ([(len(before), len(before) + len(written), kind)] if kind else [])
        shift = len(before) + len(written)
        spans += [(a + shift, b + shift, k) for a, b, k in pattern_spans(after)]
        found.append((before + written + after, spans))
    return found


def _arrays(examples: list[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and tags as arrays of examples x time; longer texts are cut, shorter ones padded."""
    codes, tags = np.zeros((len(examples), LENGTH), "u1"), np.zeros((len(examples), LENGTH), "u1")
    for row, (text, spans) in enumerate(examples):
        own = codes_of(text)[:LENGTH]
        codes[row, : len(own)] = own
        for start, end, kind in spans:
            tags[row, start:end] = KINDS.index(kind) + 1
    return codes, tags


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def crf_gradient(scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log likelihood of the tags (time x examples), and its gradients by the scores
    and transitions, from sums over all paths forwards and backwards."""
    n, m = tags.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, n):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + transitions, 1) + scores[t]
    for t in range(n - 2, -1, -1):
        behind[t] = _log_sum(transitions + (behind[t + 1] + scores[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    by_scores = np.exp(ahead + behind - total[:, None])
    pairs = ahead[:-1, :, :, None] + transitions + (behind[1:] + scores[1:])[:, :, None, :] - total[:, None, None]
    by_transitions = np.exp(pairs).sum(axis=(0, 1))
    at = np.arange(n)[:, None], np.arange(m)
    chosen = scores[(*at, tags)].sum() + transitions[tags[:-1], tags[1:]].sum()
    by_scores[(*at, tags)] -= 1
    np.subtract.at(by_transitions, (tags[:-1], tags[1:]), 1)
    return float(total.sum() - chosen) / m, by_scores / m, by_transitions / m


def gradients(tagger: Tagger, codes: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Loss and its gradient by every weight, for codes and tags of time x examples."""
    n, m = codes.shape
    scores = np.tile(tagger.bias, (n, m, 1))
    runs = []
    for way in (0, 1):
        order = range(n) if way == 0 else range(n - 1, -1, -1)
        hidden = len(tagger.recurrent[way])
        h = c = np.zeros((m, hidden), "f4")
        steps = {}
        for t in order:
            z = tagger.inputs[way][codes[t]] + h @ tagger.recurrent[way]
            i, f, o = np.split(1 / (1 + np.exp(-z[:, : 3 * hidden])), 3, axis=1)
            g = np.tanh(z[:, 3 * hidden :])
            before = h, c
            c = f * c + i * g
            h = o * np.tanh(c)
            steps[t] = (*before, i, f, o, g, np.tanh(c), h)
            scores[t] += h @ tagger.outputs[way]
        runs.append((order, steps))
    loss, by_scores, by_transitions = crf_gradient(scores, tagger.transitions, tags)
    inputs, recurrents, outputs = [], [], []
    one_hot = np.eye(N_CODES, dtype="f4")
    for way, (order, steps) in enumerate(runs):
        recurrent, output = tagger.recurrent[way], tagger.outputs[way]
        by_input, by_recurrent, by_output = (np.zeros_like(w) for w in (tagger.inputs[way], recurrent, output))
        dh = dc = 0
        for t in reversed(order):
            h_before, c_before, i, f, o, g, squashed, h = steps[t]
            by_output += h.T @ by_scores[t]
            dh = by_scores[t] @ output.T + dh
            dc = dh * o * (1 - squashed**2) + dc
            dz = np.hstack([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)])
            by_input += one_hot[codes[t]].T @ dz
            by_recurrent += h_before.T @ dz
            dh, dc = dz @ recurrent.T, dc * f
        inputs.append(by_input)
        recurrents.append(by_recurrent)
        outputs.append(by_output)
    return loss, [*inputs, *recurrents, *outputs, by_scores.sum(axis=(0, 1)), by_transitions]


def train(examples: list[Example], hidden: int = 8, epochs: int = 6, batch: int = 128, rate: float = 0.03, seed: int = 0) -> Tagger:
    """A tagger fitted to labelled texts with Adam; the same examples and seed give the same one."""
    codes, tags = _arrays(examples)
    tagger = Tagger.fresh(hidden, seed)
    weights = tagger.weights()
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    draw, step = np.random.default_rng(seed), 0
    total = epochs * -(-len(codes) // batch)
    for _ in range(epochs):
        order = draw.permutation(len(codes))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            _, found = gradients(tagger, codes[chosen].T, tags[chosen].T)
            step += 1
            now = rate * (1 - 0.9 * step / total)
            for weight, gradient, m, v in zip(weights, found, mean, square):
                gradient = np.clip(gradient, -1, 1)
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                weight -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return tagger
