"""Personal data in texts: rules for what has a fixed form, and a character model that learns from what they find.

The model is a bidirectional LSTM over kinds of characters with a CRF on top, trained in numpy on a bounded sample: on
the rules' spans and on the same numbers written in ways that the rules don't know.  It reads texts in overlapping
windows.  Each character takes its scores from the window in which it lies farthest from an edge; then the best
labels are found for the text as a whole, and runs of a label are spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.samples import take_sample

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end, place in KINDS

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Characters that have a class of their own; the rest are lower and upper case letters, digits, others and padding.
OWN_CLASS = "@.+()-_%,:/='\" \n"
PADDING, LOWER, UPPER, DIGIT, OTHER = range(5)
CLASSES = 5 + len(OWN_CLASS)


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(found: str, kind: int, check_digit: bool = True) -> bool:
    """Whether a string can be of its kind: parts up to 255, the number of digits and a card's check digit."""
    digits = re.sub("[^0-9]", "", found)
    if KINDS[kind] == "email":
        return found[:1] in LOCAL and DOMAIN.search(found) is not None
    if KINDS[kind] == "ip":
        parts = [p.lstrip("0") for p in found.split(".")]
        return len(parts) == 4 and bool(digits) and all(re.fullmatch("[0-9]{0,3}", p) and int(p or 0) < 256 for p in parts)
    return 12 <= len(digits) <= 19 and (not check_digit or luhn(digits)) if KINDS[kind] == "card" else 9 <= len(digits) <= 15


def rule_spans(text: str, check_digit: bool = True) -> list[Span]:
    """Spans of fixed form, by start and kind; e-mail addresses are found from their @ sign, so long words cost no more."""
    spans, end = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < m.start():
                spans.append((start, end := m.end(), 0))
    if re.search("[0-9]", text):
        for kind, pattern in enumerate((ADDRESS, CARD, PHONE), 1):
            spans += [(*m.span(), kind) for m in pattern.finditer(text) if valid(m[0], kind, check_digit)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _class_table() -> np.ndarray:
    table = np.full(0x250, OTHER, np.uint8)
    for code in range(len(table)):
        c = chr(code)
        table[code] = DIGIT if c in "0123456789" else LOWER if c.islower() else UPPER if c.isupper() else OTHER
    for i, c in enumerate(OWN_CLASS):
        table[ord(c)] = 5 + i
    return table


CLASS_TABLE = _class_table()


def classes(text: str) -> np.ndarray:
    """The class of every character; letters beyond the table count as others."""
    return CLASS_TABLE[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), len(CLASS_TABLE) - 1)]


#: Texts that are labelled together.
TEXTS_AT_ONCE = 2000


class Tagger:
    """Labels characters: 0 for none, then one for each of KINDS."""

    LABELS = 1 + len(KINDS)

    def __init__(self, hidden: int = 6, seed: int = 0):
        rng, h = np.random.default_rng(seed), hidden
        self.hidden = h
        self.p = {"move": np.zeros((self.LABELS, self.LABELS)), "bias": np.zeros(self.LABELS)}
        for way in "fb":
            self.p |= {f"in_{way}": rng.normal(0, 0.5, (CLASSES, 4 * h)), f"re_{way}": rng.normal(0, h ** -0.5, (h, 4 * h)),
                       f"out_{way}": rng.normal(0, 0.3, (h, self.LABELS))}
            self.p[f"in_{way}"][:, h : 2 * h] += 1  # remember at first
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, x: np.ndarray, way: str, keep: list | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Hidden states, place by place, of windows ``x`` (places, windows), as (hidden, windows).

        Gates are input, forget, output, candidate.  Their curves are straight lines with flat ends, which
        train as well here as smooth ones and take a fifth of the time.
        """
        h = self.hidden
        half = np.repeat(np.array([0.5, 1], np.float32), [3 * h, h])  # a sigmoid is half a tanh of half its input
        table, again = np.ascontiguousarray((self.p[f"in_{way}"] * half).T), np.ascontiguousarray((self.p[f"re_{way}"] * half).T)
        state = cell = np.zeros((h, x.shape[1]), table.dtype)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            gates = np.take(table, x[t], axis=1)
            gates += again @ state
            np.clip(gates, -1, 1, out=gates)
            gates[: 3 * h] *= 0.5
            gates[: 3 * h] += 0.5
            before, cell = cell, gates[h : 2 * h] * cell
            cell += gates[:h] * gates[3 * h :]
            bent = np.clip(cell, -1, 1)
            if keep is not None:
                keep.append((t, state, before, gates, bent))
            state = gates[2 * h : 3 * h] * bent
            yield t, state

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Score of every label at every place of windows ``x``: (places, labels, windows)."""
        out = np.empty((len(x), self.LABELS, x.shape[1]), np.float32)
        out[:] = self.p["bias"][:, None]
        for way in "fb":
            weights = np.ascontiguousarray(self.p[f"out_{way}"].T)
            for t, state in self._read(x, way):
                out[t] += weights @ state
        return out

    def open_places(self, scores: np.ndarray) -> np.ndarray:
        """Where ``scores`` (places, labels) leave it open whether the best path has label 0.

        Elsewhere 0 beats each other label by more than the transitions into and out of it can bring.
        """
        move = self.p["move"]
        gain = (move - move[:, :1]).max(axis=0)[1:] + (move - move[:1]).max(axis=1)[1:]
        return (scores[:, 1:] + gain >= scores[:, :1]).any(axis=1)

    def best_paths(self, runs: list[np.ndarray], cells: int = 1 << 20) -> list[np.ndarray]:
        """The best labels for each run of scores (places, labels) that has label 0 before and after it."""
        move, labels = self.p["move"], [np.zeros(0, np.uint8)] * len(runs)
        order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
        while order:
            places = len(runs[order[0]])
            some, order = order[: max(1, cells // places)], order[max(1, cells // places) :]
            scores = np.full((places, len(some), self.LABELS), -1e9, np.float32)
            scores[:, :, 0] = 0
            for k, i in enumerate(some):
                scores[: len(runs[i]), k] = runs[i]
            best, came = move[0] + scores[0], np.zeros(scores.shape, np.uint8)
            for t in range(1, places):
                paths = best[:, :, None] + move
                came[t] = paths.argmax(axis=1)
                best = paths.max(axis=1) + scores[t]
            at, path = (best + move[:, 0]).argmax(axis=1), np.zeros((places, len(some)), np.uint8)
            for t in reversed(range(places)):
                path[t] = at
                at = came[t, np.arange(len(some)), at]
            for k, i in enumerate(some):
                labels[i] = path[: len(runs[i]), k]
        return labels

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Negative log-likelihood of labels ``y`` for windows ``x``, for each place, and its gradient."""
        h, (places, rows) = self.hidden, x.shape
        kept = {way: [] for way in "fb"}
        scores = np.tile(self.p["bias"], (places, rows, 1))
        states = {way: np.empty((places, rows, h), np.float32) for way in "fb"}
        for way in "fb":
            for t, state in self._read(x, way, kept[way]):
                states[way][t] = state.T
            scores += states[way] @ self.p[f"out_{way}"]
        move = self.p["move"]

        def total(a: np.ndarray, axis: int) -> np.ndarray:
            top = a.max(axis=axis, keepdims=True)
            return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, places):
            ahead[t] += total(ahead[t - 1][:, :, None] + move, 1)
        for t in reversed(range(places - 1)):
            back[t] = total(move + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        every = total(ahead[-1], 1)
        likely = np.exp(ahead + back - every[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + move + (scores[1:] + back[1:])[:, :, None, :] - every[:, None, None]).sum(axis=(0, 1))
        one = np.eye(self.LABELS, dtype=np.float32)
        truth = np.take_along_axis(scores, y[:, :, None].astype(int), 2).sum() + move[y[:-1], y[1:]].sum()
        np.subtract.at(pairs, (y[:-1], y[1:]), 1)
        slope = (likely - one[y]) / (places * rows)
        grad = {"move": pairs / (places * rows), "bias": slope.sum(axis=(0, 1))}
        for way in "fb":
            grad[f"out_{way}"] = np.einsum("trh,trl->hl", states[way], slope)
            below = slope @ self.p[f"out_{way}"].T
            grad[f"in_{way}"], grad[f"re_{way}"] = np.zeros_like(self.p[f"in_{way}"]), np.zeros_like(self.p[f"re_{way}"])
            d_state = d_cell = np.zeros((h, rows), np.float32)
            for t, state, cell, gates, bent in reversed(kept[way]):
                i, f, o, g = (gates[k * h : (k + 1) * h] for k in range(4))
                d_state = d_state + below[t].T
                d_cell = d_cell + d_state * o * (np.abs(bent) < 1)
                d_gates = np.vstack([d_cell * g, d_cell * cell, d_state * bent, d_cell * i])
                d_gates[: 3 * h] *= 0.25 * ((gates[: 3 * h] > 0) & (gates[: 3 * h] < 1))
                d_gates[3 * h :] *= np.abs(g) < 1
                np.add.at(grad[f"in_{way}"], x[t], d_gates.T)
                grad[f"re_{way}"] += state @ d_gates.T
                d_state, d_cell = self.p[f"re_{way}"] @ d_gates, d_cell * f
        return float(every.sum() - truth) / (places * rows), grad

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 400, rows: int = 64, rate: float = 0.02, seed: int = 0) -> Tagger:
        """Adam on random batches of the windows ``x`` with labels ``y``, both (windows, places)."""
        rng, mean, square = np.random.default_rng(seed), {}, {}
        for step in range(1, steps + 1 if len(x) else 1):
            take = rng.integers(0, len(x), rows)
            _, grad = self.gradient(x[take].T, y[take].T)
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grad.items():
                mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
                square[k] = 0.99 * square.get(k, 0) + 0.01 * g * g
                self.p[k] = (self.p[k] - now * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self


def rewritten(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with phone numbers without their plus sign and card numbers with other separators, and where the spans are then."""
    parts, moved, end, size = [], [], 0, 0
    for start, stop, kind in spans:
        if start >= end:
            found = text[start:stop]
            if KINDS[kind] == "phone":
                found = found.removeprefix("+")
            if KINDS[kind] in ("phone", "card"):
                found = re.sub("[ -]", str(rng.choice([" ", "-", "."])), found)
            parts += [text[end:start], found]
            size += start - end
            moved.append((size, size + len(found), kind))
            size, end = size + len(found), stop
    return "".join([*parts, text[end:]]), moved


def examples(texts: list[str], size: int = 96, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character classes and labels: some around each span or number, and one anywhere in each text.

    Texts with spans come twice, the second time rewritten.  Card numbers count here whatever their check digit, which
    classes don't show; it is checked on what the model finds.
    """
    rng, x, y = np.random.default_rng(seed), [], []
    known = [(t, rule_spans(t, check_digit=False)) for t in texts]
    for text, spans in known + [rewritten(t, spans, rng) for t, spans in known if spans]:
        found, labels = classes(text), np.zeros(len(text), np.uint8)
        for start, end, kind in spans:
            labels[start:end] = kind + 1
        spots = [m.start() for m in re.finditer(r"[0-9@][^\n]{0,40}", text)][:8]
        for at in [*spots, int(rng.integers(0, len(text) + 1))]:
            start = max(0, min(at - int(rng.integers(10, size - 10)), len(text) - size))
            x.append(np.pad(found[start : start + size], (0, size - len(found[start : start + size]))))
            y.append(np.pad(labels[start : start + size], (0, size - len(labels[start : start + size]))))
    return np.array(x).reshape(-1, size), np.array(y).reshape(-1, size)


def label_texts(tagger: Tagger, texts: list[str], size: int = 1024, overlap: int = 64, at_once: int = 1024) -> list[np.ndarray]:
    """The best labels of every text as a whole, from scores of windows of ``size`` characters that overlap by ``overlap``.

    Only places whose label is open keep their scores; between places that surely have label 0, runs of open ones
    don't depend on each other, so the result is that of one search through the whole text.
    """
    found, step = [classes(t) for t in texts], size - overlap
    windows = sorted(((min(size, len(c) - start), i, start) for i, c in enumerate(found) for start in range(0, max(1, len(c) - overlap), step) if len(c)), reverse=True)
    places, scores = [[] for _ in texts], [[] for _ in texts]
    for k in range(0, len(windows), at_once):
        some = windows[k : k + at_once]
        x = np.zeros((len(some), some[0][0]), np.uint8)
        for row, (n, i, start) in zip(x, some):
            row[:n] = found[i][start : start + n]
        every = tagger.scores(np.ascontiguousarray(x.T))
        for column, (n, i, start) in enumerate(some):
            first = overlap // 2 if start else 0
            own = every[first : n - overlap // 2 if start + n < len(found[i]) else n, :, column]
            at = np.flatnonzero(tagger.open_places(own))
            places[i].append(at + start + first)
            scores[i].append(own[at])
    runs, where, labels = [], [], [np.zeros(len(c), np.uint8) for c in found]
    for i, parts in enumerate(places):
        if sum(map(len, parts)):
            at = np.concatenate(parts)
            order = at.argsort()
            at, own = at[order], np.concatenate(scores[i])[order]
            cuts = np.flatnonzero(np.diff(at) > 1) + 1
            runs += np.split(own, cuts)
            where += [(i, places) for places in np.split(at, cuts)]
    for (i, at), path in zip(where, tagger.best_paths(runs)):
        labels[i][at] = path
    return labels


def learned_spans(text: str, labels: np.ndarray, known: list[Span]) -> list[Span]:
    """Runs of one label, without white space at their ends, that can be of their kind and touch no known span."""
    edges, spans = np.flatnonzero(np.diff(labels, prepend=0, append=0)).tolist(), []
    for start, end in zip(edges, edges[1:]):
        if labels[start]:
            found, kind = text[start:end].lstrip(), int(labels[start]) - 1
            start = end - len(found)
            end = start + len(found.rstrip())
            if valid(text[start:end], kind) and all(end <= s or e <= start for s, e, _ in known):
                spans.append((start, end, kind))
    return spans


def train_tagger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", most_texts: int = 1000, most_characters: int = 20_000) -> Tagger:
    """A tagger trained on the rules' spans in at most ``most_texts`` texts with a digit or an @ sign and as many others,
    picked by a hash of their ids, and at most so many characters of each.  Without the former it finds nothing."""
    some = F.coalesce(F.col(text).rlike("[0-9@]"), F.lit(False))
    with_some, all_texts = docs.agg(F.count_if(some), F.count(text)).first()
    picked = docs.filter(F.col(text).isNotNull())
    texts = [take_sample(rows.select(F.left(text, F.lit(most_characters)).alias("text"), doc_id), size, most_texts, doc_id, "text")
             for rows, size in ((picked.filter(some), with_some), (picked.filter(~some), all_texts - with_some))]
    tagger = Tagger()
    if not texts[0]:
        tagger.p["bias"][0] = 1e6
        return tagger
    return tagger.fit(*examples(sorted(r["text"] for rows in texts for r in rows)))


def all_spans(tagger: Tagger, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
    """Of each text the rules' spans, and those with the learned ones in order.

    Every kind of datum has a digit or an @ sign, so nothing can be found in texts without either, and they aren't read.
    """
    some = [i for i, t in enumerate(texts) if re.search("[0-9@]", t)]
    labels = dict(zip(some, label_texts(tagger, [texts[i] for i in some])))
    for i, text in enumerate(texts):
        known = rule_spans(text) if i in labels else []
        yield known, sorted(known + learned_spans(text, labels[i], known), key=lambda s: (s[0], s[2])) if i in labels else known


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, base, spans`` for every row: spans of fixed form, and those together with the learned ones.

    A span is ``start, end, kind`` in characters, the end exclusive.  Null and empty texts have none; repeated rows
    give repeated results.
    """
    tagger = train_tagger(docs, doc_id, text)
    span = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                found = list(all_spans(tagger, [t or "" for t in batch[1][i : i + TEXTS_AT_ONCE].to_pylist()]))
                columns = [pa.array([[{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in spans] for spans in column], span) for column in zip(*found)]
                yield pa.RecordBatch.from_arrays([batch[0][i : i + TEXTS_AT_ONCE], *columns], ["doc_id", "base", "spans"])

    spans = "array<struct<start:bigint,end:bigint,kind:string>>"
    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text).mapInArrow(run, f"doc_id bigint, base {spans}, spans {spans}")


def mask(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each personal datum replaced by its kind in brackets; of overlapping ones, all they cover by the first's."""
    tagger = train_tagger(docs, doc_id, text)

    def masked(body: str | None, spans: list[Span]) -> str | None:
        parts, end = [], 0
        for start, stop, kind in spans:
            if start >= end:
                parts += [body[end:start], f"[{KINDS[kind]}]"]
            end = max(end, stop)
        return "".join([*parts, body[end:]]) if parts else body

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                texts = part[at].to_pylist()
                new = [masked(t, spans) for t, (_, spans) in zip(texts, all_spans(tagger, [t or "" for t in texts]))]
                yield part.set_column(at, part.schema.field(at), pa.array(new, part.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data in all documents, a digest of the spans of fixed form, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(joined("base")), 256).alias("base_sha256"), F.expr(joined("spans")).alias("spans"))
