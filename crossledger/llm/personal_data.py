"""Personal data in texts: patterns find the usual notations, a character model finds others.

The patterns know e-mail and IP addresses, card and phone numbers. The model is a bidirectional LSTM
over characters whose outputs feed a conditional random field, written in numpy. It learns from the
spans that the patterns label in a sample of the texts. Labelled spans are also rewritten in other
notations, such as "(at)" or numbers without "+", so the model finds what the patterns miss. Every
such notation holds a digit or an at sign, so only the surroundings of these are read, in
overlapping windows. Each window is decoded by itself; then the most certain set of spans that
don't overlap is chosen for the whole text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.llm.common import TEXTS_AT_ONCE, whole

KINDS = ("email", "ip", "card", "phone")
#: Texts that training windows are taken from, and windows, at most.
MAX_TEXTS, MAX_WINDOWS = 50_000, 4000
WINDOW, STEP = 64, 32
#: Characters read on both sides of a digit or at sign.
AROUND = 24
#: A span of the model counts if each of its characters is at least this certain.
CERTAIN = 0.9

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[\d@＠]|[(\[]at[)\]]")
#: Other notations of each kind: what to replace, and by what.
NOTATIONS = {
    "email": (("@", " (at) "), ("@", "[at]"), ("@", " @ "), ("@", "＠")),
    "ip": ((".", "[.]"), (".", " . "), (".", "(.)")),
    "card": ((" ", "."), ("-", "/"), ("", "")),
    "phone": (("+", ""), ("+", "00"), ("+1 ", ""), (" ", "/"), ("-", " "), ("+1", "0")),
}

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all spans that the patterns find, kind by kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        before = text[end:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        if domain and local:
            found.append(("email", at - local, domain.end()))
        end = domain.end() if domain and local else at + 1
        at = text.find("@", end)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


# Printable ASCII characters are symbols of their own; capitals, white space and others share one each.
_SYMBOLS = 75


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    low = np.where((codes >= 65) & (codes <= 90), 71, np.where(codes < 65, codes - 32, codes - 58))
    digit = np.array([c.isdigit() for c in text]) if codes.max(initial=0) > 127 else np.zeros(len(codes), bool)
    known = np.where((codes < 33) | (codes == 0xA0), 72, np.where(codes < 127, low, np.where(codes == 0xFF20, 32, 73)))
    return np.where(digit & (codes > 127), 16, known)


def tags(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside, 2k + 1 at the start of a span of kind k and 2k + 2 inside it."""
    found = np.zeros(length, np.int64)
    for kind, start, end in spans:
        k = KINDS.index(kind)
        found[start:end] = 2 * k + 2
        found[start] = 2 * k + 1
    return found


def tag_spans(found: np.ndarray) -> list[Span]:
    """The spans that a row of tags marks."""
    spans, start = [], None
    for i, tag in enumerate([*found.tolist(), 0]):
        if start is not None and (tag == 0 or tag % 2):
            spans.append((KINDS[(int(found[start]) - 1) // 2], start, i))
            start = None
        if tag % 2:
            start = i
    return spans


N_TAGS = 2 * len(KINDS) + 1
#: What follows what: inside a span only after its start or inside, nothing else.
_ALLOWED = np.array([[b == 0 or b % 2 == 1 or a in (b, b - 1) for b in range(N_TAGS)] for a in range(N_TAGS)])
_FORBIDDEN = np.where(_ALLOWED, 0.0, -1e4).astype(np.float32)
_START = np.where(np.arange(N_TAGS) % 2 + (np.arange(N_TAGS) == 0) > 0, 0.0, -1e4).astype(np.float32)


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Bidirectional LSTM with CRF transitions over rows of ``WINDOW`` symbols."""

    def __init__(self, width: int = 24, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.width = width
        self.weights = {
            "out": draw.normal(0, 0.1, (2 * width, N_TAGS)),
            "bias": np.zeros(N_TAGS),
            "steps": np.zeros((N_TAGS, N_TAGS)),
        }
        for way in ("ahead", "back"):
            self.weights[f"{way} in"] = draw.normal(0, 0.3, (_SYMBOLS, 4 * width))
            self.weights[f"{way} self"] = draw.normal(0, 1 / np.sqrt(width), (width, 4 * width))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _lstm(self, rows: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states in reading order, and what the gradient needs. Gates: input, forget, output, new."""
        w, n = self.width, len(rows)
        inputs, own = self.weights[f"{way} in"], self.weights[f"{way} self"]
        h, c, states, kept = np.zeros((n, w), np.float32), np.zeros((n, w), np.float32), [], []
        for t in range(rows.shape[1]):
            gates = inputs[rows[:, t]] + h @ own
            gates[:, : 3 * w] = 1 / (1 + np.exp(-np.clip(gates[:, : 3 * w], -30, 30)))
            gates[:, 3 * w :] = np.tanh(gates[:, 3 * w :])
            before, held = c, h
            c = gates[:, w : 2 * w] * c + gates[:, :w] * gates[:, 3 * w :]
            h = gates[:, 2 * w : 3 * w] * np.tanh(c)
            states.append(h)
            kept.append((gates, before, c, held))
        return np.stack(states, 1), kept

    def _lstm_back(self, rows: np.ndarray, way: str, kept: list, d_states: np.ndarray, grads: dict) -> None:
        w, own = self.width, self.weights[f"{way} self"]
        d_gates, d_own = np.empty((rows.shape[1], len(rows), 4 * w), np.float32), np.zeros_like(own)
        dh, dc = np.zeros_like(d_states[:, 0]), np.zeros_like(d_states[:, 0])
        for t in range(rows.shape[1] - 1, -1, -1):
            gates, before, c, held = kept[t]
            i, f, o, new = (gates[:, k * w : (k + 1) * w] for k in range(4))
            dh = dh + d_states[:, t]
            flat = np.tanh(c)
            dc = dc + dh * o * (1 - flat * flat)
            d = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * flat * o * (1 - o), dc * i * (1 - new * new)], 1)
            d_gates[t] = d
            d_own += held.T @ d
            dh, dc = d @ own.T, dc * f
        read = np.eye(_SYMBOLS, dtype=np.float32)[rows.T.ravel()]
        grads[f"{way} in"], grads[f"{way} self"] = read.T @ d_gates.reshape(-1, 4 * w), d_own

    def _emissions(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept = self._lstm(rows, "ahead")
        back, kept_back = self._lstm(rows[:, ::-1], "back")
        states = np.concatenate([ahead, back[:, ::-1]], 2)
        return states @ self.weights["out"] + self.weights["bias"], states, kept, kept_back

    def _marginals(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of every tag at every place, and of every step from tag to tag summed over all rows."""
        steps, length = self.weights["steps"] + _FORBIDDEN, emissions.shape[1]
        ahead, back = np.empty_like(emissions), np.zeros_like(emissions)
        ahead[:, 0] = emissions[:, 0] + _START
        for t in range(1, length):
            ahead[:, t] = _sum_exp(ahead[:, t - 1, :, None] + steps, 1) + emissions[:, t]
            back[:, length - 1 - t] = _sum_exp(steps + (emissions[:, length - t] + back[:, length - t])[:, None], 2)
        total = _sum_exp(ahead[:, -1], 1)[:, None, None]
        follow = ahead[:, :-1, :, None] + steps + (emissions[:, 1:] + back[:, 1:])[:, :, None]
        return np.exp(ahead + back - total), np.exp(follow - total[..., None]).sum((0, 1))

    def gradient(self, rows: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean negative log-likelihood of the ``wanted`` tags changes with each weight."""
        emissions, states, kept, kept_back = self._emissions(rows)
        chance, followed = self._marginals(emissions)
        d = (chance - np.eye(N_TAGS, dtype=np.float32)[wanted]) / len(rows)
        true_steps = np.zeros((N_TAGS, N_TAGS), np.float32)
        np.add.at(true_steps, (wanted[:, :-1], wanted[:, 1:]), 1)
        grads = {"out": np.tensordot(states, d, ((0, 1), (0, 1))), "bias": d.sum((0, 1)), "steps": (followed - true_steps) / len(rows)}
        d_states = d @ self.weights["out"].T
        self._lstm_back(rows, "ahead", kept, d_states[..., : self.width], grads)
        self._lstm_back(rows[:, ::-1], "back", kept_back, d_states[:, ::-1, self.width :], grads)
        return grads

    def fit(self, rows: np.ndarray, wanted: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.01) -> "Tagger":
        """Learn by Adam; every step takes ``batch`` rows."""
        draw = np.random.default_rng(11)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(rows), batch)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, g in self.gradient(rows[chosen], wanted[chosen]).items():
                g = np.clip(g, -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * g
                spread[name] = 0.99 * spread[name] + 0.01 * g * g
                unbiased = mean[name] / (1 - 0.9**step), np.sqrt(spread[name] / (1 - 0.99**step))
                self.weights[name] -= (pace * unbiased[0] / (unbiased[1] + 1e-8)).astype(np.float32)
        return self

    def decode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest tags of every row (Viterbi), and the chance of each of them."""
        emissions = self._emissions(rows)[0]
        steps, n = self.weights["steps"] + _FORBIDDEN, len(rows)
        score, came = emissions[:, 0] + _START, []
        for t in range(1, rows.shape[1]):
            reached = score[:, :, None] + steps
            came.append(reached.argmax(1))
            score = reached.max(1) + emissions[:, t]
        best = [score.argmax(1)]
        for back in reversed(came):
            best.append(back[np.arange(n), best[-1]])
        found = np.stack(best[::-1], 1)
        return found, np.take_along_axis(self._marginals(emissions)[0], found[..., None], 2)[..., 0]


def zones(text: str) -> list[tuple[int, int]]:
    """The surroundings of all digits and at signs, joined where they touch."""
    found: list[tuple[int, int]] = []
    for m in _SIGNS.finditer(text):
        start, end = max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)
        if found and start <= found[-1][1]:
            start, _ = found.pop()
        found.append((start, end))
    return found


def windows(text: str) -> list[int]:
    """Starts of overlapping windows that cover the zones of a text."""
    return sorted({start for a, b in zones(text) for start in range(a, max(a + 1, b - STEP), STEP)})


def reconciled(candidates: dict[Span, float], fixed: list[Span]) -> list[Span]:
    """The candidates with the highest total certainty that overlap neither each other nor ``fixed`` spans."""
    taken = sorted((start, end) for _, start, end in fixed)
    starts = [start for start, _ in taken]

    def is_free(start: int, end: int) -> bool:
        # Fixed spans of different kinds may overlap, so their ends aren't in order.
        return all(e <= start for _, e in taken[: bisect_right(starts, end - 1)])

    spans = sorted((s for s in candidates if is_free(s[1], s[2])), key=lambda s: (s[2], s[1], s[0]))
    ends = [s[2] for s in spans]
    best: list[tuple[float, int]] = [(0.0, -1)]
    for i, span in enumerate(spans):
        before = bisect_right(ends, span[1], 0, i)
        best.append(max((best[i][0], -1), (best[before][0] + candidates[span], before), key=lambda x: x[0]))
    chosen, i = [], len(spans)
    while i:
        before = best[i][1]
        if before < 0:
            i -= 1
        else:
            chosen.append(spans[i - 1])
            i = before
    return chosen[::-1]


def model_spans(texts: list[str], fixed: list[list[Span]], model: Tagger) -> list[list[Span]]:
    """What the model finds in each text besides its ``fixed`` spans."""
    places = [(i, start) for i, text in enumerate(texts) for start in windows(text)]
    found: list[dict[Span, float]] = [{} for _ in texts]
    for at in range(0, len(places), 1024):
        part = places[at : at + 1024]
        decoded, chances = model.decode(np.stack([symbols(texts[i][s : s + WINDOW].ljust(WINDOW)) for i, s in part]))
        for (i, start), row, chance in zip(part, decoded, chances, strict=True):
            for kind, a, b in tag_spans(row) if row.any() else []:
                # A span at the edge of a window is cut off; a neighbouring window has it whole.
                cut_off = (a == 0 and start > 0) or (b == WINDOW and start + WINDOW < len(texts[i]))
                sure = float(chance[a:b].min())
                if not cut_off and sure >= CERTAIN and start + b <= len(texts[i]):
                    span = kind, start + a, start + b
                    found[i][span] = max(sure, found[i].get(span, 0.0))
    return [reconciled(f, spans) if f else [] for f, spans in zip(found, fixed, strict=True)]


def rewritten(text: str, spans: list[Span], number: int) -> tuple[str, list[Span]]:
    """A text with its spans in another notation, and where they are then."""
    parts, moved, at, size = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < at:
            continue
        old, new = NOTATIONS[kind][number % len(NOTATIONS[kind])]
        changed = text[start:end].replace(old, new) if old else text[start:end]
        parts += [text[at:start], changed]
        size += start - at
        moved.append((kind, size, size + len(changed)))
        size += len(changed)
        at = end
    return "".join([*parts, text[at:]]), moved


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of texts with a tag for each character: as they stand, and in another notation."""
    for batch in batches:
        texts, marks = [], []
        for text in batch.column(0).to_pylist():
            spans = pattern_spans(text)
            for a, b in zones(text):
                inside = [(kind, s - a, e - a) for kind, s, e in spans if a <= s and e <= b]
                for n in range(3 if inside else 1):
                    piece, held = rewritten(text[a:b], inside, len(text) + n) if n else (text[a:b], inside)
                    row = tags(len(piece), held)
                    for start in range(0, max(1, len(piece) - STEP), STEP):
                        texts.append(piece[start : start + WINDOW].ljust(WINDOW))
                        cut = np.pad(row[start : start + WINDOW], (0, max(0, WINDOW - len(row) + start)))
                        # A span that began before the window can't be told from its end alone.
                        cut[: next((i for i, tag in enumerate(cut) if tag == 0 or tag % 2), WINDOW)] = 0
                        marks.append(cut.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(marks, pa.binary())], ["text", "tags"])


def train_tagger(docs: DataFrame, text: str = "text", max_texts: int = MAX_TEXTS, max_windows: int = MAX_WINDOWS) -> Tagger | None:
    """A tagger trained on some ``max_texts`` evenly drawn texts; None if none holds a labelled span."""
    million = F.lit(1_000_000)
    drawn = docs.select(whole(text).alias("text"))
    drawn = drawn.where(F.pmod(F.xxhash64("text"), million) < min(1.0, max_texts / max(1, docs.count())) * 1_000_000)
    found = drawn.mapInArrow(_samples, "text string, tags binary").distinct()
    rows = found.orderBy(F.xxhash64("text", "tags"), "text").limit(max_windows).toArrow()
    if not rows.num_rows:
        return None
    marks = np.frombuffer(b"".join(rows["tags"].to_pylist()), np.uint8).reshape(-1, WINDOW).astype(np.int64)
    if not marks.any():
        return None
    return Tagger().fit(np.stack([symbols(t) for t in rows["text"].to_pylist()]), marks)


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", model: Tagger | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, patterns and found (spans: kind, start, end).

    patterns are the spans of the patterns alone; found adds the model's, which never overlap them.
    Places count characters (code points) from 0, ends are exclusive, and spans come by kind, then by start.
    NULL and empty texts have none. Repeated rows are read alike. Without any labelled span in the
    texts there is no model, and both lists are equal.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or train_tagger(docs, text))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def listed(spans: list[Span]) -> list[dict]:
        rows = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
        return [dict(zip(("kind", "start", "end"), row, strict=True)) for row in rows]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = part.column(1).to_pylist()
                fixed = [pattern_spans(t) for t in texts]
                more = model_spans(texts, fixed, shared.value) if shared.value else [[]] * len(texts)
                columns = [
                    pa.array([listed(f) for f in fixed], kind),
                    pa.array([listed(f + m) for f, m in zip(fixed, more, strict=True)], kind),
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "patterns", "found"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), whole(text).alias("text"))
    spans = "array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, patterns {spans}, found {spans}")


def personal_data_report(found: DataFrame) -> DataFrame:
    """Per row of `personal_data`: pattern spans by kind, their digest, and all spans as text."""
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [f"CAST(size(filter(patterns, s -> s.kind = '{k}')) AS long) AS n_{k}" for k in KINDS]
    return found.selectExpr(
        "doc_id", *counts, f"sha2({joined.format('patterns')}, 256) AS base_sha256", f"{joined.format('found')} AS spans"
    )
