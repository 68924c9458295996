"""Log-probabilities of documents from a small causal self-attention model.

The model reads the subword ids of a public tokenizer.  Ids fall into classes:
the most frequent ones have a class each, the others share classes of about
equal weight.  The next class depends on the id before it and, through one head of
self-attention, on the ``WINDOW`` ids before it, each with an embedding of its
own; the id then depends on its class and on the id before.  Windows overlap, and each token is
scored once, in the window where it has the longest past.

Counts of words, ids and neighbouring ids cover the whole training corpus.
Pairs of neighbours are a stored table; the ``KEPT_PAIRS`` most frequent ones at
most are looked up in memory, the others by a join.
The attention weights are trained on all windows of each shard of the corpus,
and averaged, so training grows with the corpus.  What reaches the driver is bounded by vocabulary, classes and ``KEPT_PAIRS``.

Beside the model's score stands a baseline: single words with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.llm.groups import map_groups
from deskline.llm.scratch import ROW, numbered, stored
from deskline.llm.tokens import GROUP_BYTES, tokenizer_file, word_encoder
from deskline.llm.words import CHUNK_BYTES, chunks, hash_words, small_batches

VOCABULARY = 49408
#: Stands before and after each text.
END = 49407
CLASSES, OWN_CLASSES = 128, 96
#: Weight of overall rates against what followed an id.
PRIOR = 5
#: Pairs of neighbouring ids that are looked up in memory, at most.
KEPT_PAIRS = 1 << 22
#: Neighbours gathered before they are counted.
GATHERED = 1 << 21
#: Words gathered before they are counted.
GATHERED_WORDS = 1 << 19
WINDOW, STRIDE, WIDTH = 32, 16, 16
#: Windows of a training step, and the steps of a task at least; a task with few documents passes over them again.
STEP_WINDOWS, LEAST_STEPS = 128, 200
#: Windows that a task gathers and shuffles before it learns from them.
SHUFFLED = STEP_WINDOWS * LEAST_STEPS
#: Attention weights are trained on shards of about this many ids, and averaged.
SHARD_IDS = 1 << 20
#: Windows scored at once; their scores fit a core's cache.
SCORED_WINDOWS = 128
#: Words that make up at least this part of all tokens are looked up in memory: at most its inverse.
FREQUENT = 1 / (1 << 20)
PAD = VOCABULARY  # stands before the start of a text and has a class of its own
SHAPES = {"embed": (VOCABULARY + 1, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
          "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES)}
TOTALS = [f"total_{k}" for k in range(WIDTH)]
_END_WORD = -1  # counts as a word of its own


class Vocabulary(NamedTuple):
    classes: np.ndarray  # of each id and of PAD
    within: np.ndarray  # probability of each id in its class


class Neighbours(NamedTuple):
    """What follows each id."""
    pairs: np.ndarray  # natural log-probability of each class after each id
    keys: np.ndarray  # sorted frequent pairs of ids, as id * VOCABULARY + next id, whose next id shares its class
    counts: np.ndarray  # of each pair
    totals: np.ndarray  # count of each shared class after each id


def held_out(doc_id: Column) -> Column:
    """Documents that nothing is learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def make_vocabulary(counts: np.ndarray) -> Vocabulary:
    """Classes of ids from their counts."""
    order = np.argsort(-counts, kind="stable")
    classes = np.zeros(len(counts), np.int64)
    classes[order[:OWN_CLASSES]] = np.arange(OWN_CLASSES)
    rest = order[OWN_CLASSES:]
    weight = np.cumsum(counts[rest] + 0.5)
    classes[rest] = OWN_CLASSES + np.minimum(weight / weight[-1] * (CLASSES - OWN_CLASSES), CLASSES - OWN_CLASSES - 1).astype(np.int64)
    total = np.bincount(classes, counts + 0.5, CLASSES)
    return Vocabulary(np.append(classes, CLASSES), (counts + 0.5) / total[classes])


def windows(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(past, next ids, document) of each window: ``WINDOW`` ids, and the ids that follow the last ``STRIDE`` of them.

    Next ids beyond a text are -1.  A text is scored with its end.
    """
    lead = WINDOW - STRIDE
    spans = [-(-(len(x) + 1) // STRIDE) * STRIDE for x in ids]
    past = np.full(sum(spans) + lead * len(ids), PAD, np.int64)
    following = np.full(sum(spans), -1, np.int64)
    starts, at, to = [], 0, 0
    for x, span in zip(ids, spans):
        past[at + lead] = END
        past[at + lead + 1:at + lead + 1 + len(x)] = x
        following[to:to + len(x)] = x
        following[to + len(x)] = END
        starts.append(np.arange(at, at + span, STRIDE))
        at, to = at + lead + span, to + span
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    document = np.repeat(np.arange(len(ids)), [s // STRIDE for s in spans])
    return past[starts[:, None] + np.arange(WINDOW)], following.reshape(-1, STRIDE), document


#: What attention adds to a score, and scores of attention, stay within this, so that exponentials stay finite.
_BOUND = 40
#: Added to attention that must not be paid.
_HIDDEN = np.float32(-1e9)
_LATER = (np.arange(WINDOW)[None, :] > np.arange(WINDOW - STRIDE, WINDOW)[:, None]) * _HIDDEN


def _flat(x: np.ndarray) -> np.ndarray:
    """All rows of a stack of matrices as one matrix, which is multiplied in one go."""
    return x.reshape(-1, x.shape[-1])


def _times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``x @ weights`` for a stack of matrices and one matrix."""
    return (_flat(x) @ weights).reshape(*x.shape[:-1], weights.shape[1])


def forward(p: dict[str, np.ndarray], after: np.ndarray, past: np.ndarray) -> dict[str, np.ndarray]:
    """Attention of the last ``STRIDE`` places over all earlier ones, and scores of the next class.

    The log-probability of a class is its score less ``total``.  ``past`` holds ids; ``after`` what the id at each of the last places says of the next class.
    """
    h = p["embed"].take(past, 0)
    h += p["place"]
    q, k, v = _times(h[:, WINDOW - STRIDE:], p["query"] / np.float32(WIDTH**0.5)), _times(h, p["key"]), _times(h, p["value"])
    weights = q @ k.transpose(0, 2, 1)
    np.clip(weights, -_BOUND, _BOUND, out=weights)
    weights += _LATER
    weights += ((past == PAD) * _HIDDEN)[:, None]
    np.exp(weights, out=weights)
    weights /= _times(weights, np.ones((WINDOW, 1), weights.dtype))
    mixed = weights @ v
    scores = _times(mixed, p["out"])
    np.clip(scores, -_BOUND, _BOUND, out=scores)
    scores += after
    powers = np.exp(scores)
    sums = _times(powers, np.ones((CLASSES, 1), scores.dtype))
    return {"h": h, "q": q, "k": k, "v": v, "weights": weights, "mixed": mixed, "scores": scores, "total": np.log(sums),
            "powers": powers, "sums": sums}


def gradients(p: dict[str, np.ndarray], after: np.ndarray, past: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean loss over targets that are not negative."""
    f = forward(p, after, past)
    known = target >= 0
    share = (known / max(known.sum(), 1)).astype(np.float32)
    d = f["powers"]
    d *= share[..., None] / f["sums"]
    _flat(d)[np.arange(target.size), np.maximum(target, 0).ravel()] -= share.ravel()
    mixed = _times(d, p["out"].T)
    weights = mixed @ f["v"].transpose(0, 2, 1)
    weights -= np.einsum("nij,nij->ni", weights, f["weights"])[..., None]
    weights *= f["weights"]
    q, k, v = weights @ f["k"], weights.transpose(0, 2, 1) @ f["q"], f["weights"].transpose(0, 2, 1) @ mixed
    h = _times(k, p["key"].T) + _times(v, p["value"].T)
    q /= np.float32(WIDTH**0.5)
    h[:, WINDOW - STRIDE:] += _times(q, p["query"].T)
    order = np.argsort(past, axis=None, kind="stable")
    ids = past.ravel()[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    embed = np.zeros(p["embed"].shape, h.dtype)
    embed[ids[starts]] = np.add.reduceat(_flat(h)[order], starts)
    return {"embed": embed, "place": h.sum(0), "query": _flat(f["h"][:, WINDOW - STRIDE:]).T @ _flat(q),
            "key": _flat(f["h"]).T @ _flat(k), "value": _flat(f["h"]).T @ _flat(v), "out": _flat(f["mixed"]).T @ _flat(d)}


def first_weights(classes: np.ndarray) -> dict[str, np.ndarray]:
    """Where training starts: ids of a class have equal embeddings, and the attention adds nothing yet."""
    rng = np.random.default_rng(5)
    p = {"embed": rng.normal(0, 0.3, (CLASSES + 1, WIDTH))[classes]}
    p |= {n: np.zeros(s) if n == "out" else rng.normal(0, 0.3, s) for n, s in SHAPES.items() if n != "embed"}
    return {n: x.astype(np.float32) for n, x in p.items()}


def count_pairs(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct))


def class_counts(keys: np.ndarray, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each id."""
    before, following = np.divmod(keys, VOCABULARY)
    return np.bincount(before * CLASSES + classes[following], counts, VOCABULARY * CLASSES).reshape(-1, CLASSES).astype(np.float32)


def class_rates(counts: np.ndarray) -> np.ndarray:
    """``PRIOR`` times the overall rate of each class."""
    return (PRIOR * (counts.sum(0) + 0.5) / (counts.sum() + 0.5 * CLASSES)).astype(np.float32)


def log_pairs(counts: np.ndarray) -> np.ndarray:
    """Natural log-probability of each class after each id, smoothed by the classes' own rates."""
    return np.log((counts + class_rates(counts)) / (counts.sum(1, keepdims=True) + PRIOR))


def neighbours(keys: np.ndarray, counts: np.ndarray, classes: np.ndarray, after: np.ndarray | None = None) -> Neighbours:
    """What follows each id, from counted pairs of ids; ``after`` has the class counts if these are not all pairs."""
    after = class_counts(keys, counts, classes) if after is None else after
    shared = classes[keys % VOCABULARY] >= OWN_CLASSES
    return Neighbours(log_pairs(after), keys[shared], counts[shared].astype(np.float32), after[:, OWN_CLASSES:].copy())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, n) of neighbouring ids, counted ``GATHERED`` at a time."""
    held, gathered = [], 0

    def counted() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.record_batch([pa.array(pairs), pa.array(n)], ["pair", "n"])

    for batch in batches:
        for data in batch["ids"].to_pylist():
            ids = np.concatenate(([END], np.frombuffer(data, np.uint16), [END])).astype(np.int64)
            held.append(ids[:-1] * VOCABULARY + ids[1:])
            gathered += len(held[-1])
            if gathered > GATHERED:
                yield counted()
                gathered = 0
    if held:
        yield counted()


def count_neighbours(encoded: DataFrame) -> DataFrame:
    """(pair, n) of all neighbouring ids, stored."""
    return stored(encoded.select("ids").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")


def gather_neighbours(pairs: DataFrame, classes: np.ndarray, most: int = KEPT_PAIRS) -> tuple[Neighbours, np.ndarray, int]:
    """What follows each id, how often each class does, and the count from which on pairs are held in memory: ``most`` of them at most."""
    def by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, following = np.divmod(batch["pair"].to_numpy(), VOCABULARY)
            keys, n = count_pairs([before * CLASSES + classes[following]], [batch["n"].to_numpy()])
            yield pa.record_batch([pa.array(keys), pa.array(n)], ["i", "n"])

    sums = pairs.mapInArrow(by_class, "i long, n double").groupBy("i").agg(F.sum("n").alias("n")).toArrow()
    after = np.zeros(VOCABULARY * CLASSES, np.float32)
    after[sums["i"].to_numpy()] = sums["n"].to_numpy()
    sizes = dict(pairs.groupBy(F.length(F.bin("n"))).count().collect())  # by binary digits of n, 63 rows at most
    digits, held = max(sizes, default=0) + 1, 0
    while digits > 1 and held + sizes.get(digits - 1, 0) <= most:
        digits -= 1
        held += sizes.get(digits, 0)
    least = 1 << (digits - 1)
    frequent = pairs.where(F.col("n") >= least).orderBy("pair").toArrow()
    after = after.reshape(-1, CLASSES)
    return neighbours(frequent["pair"].to_numpy(), frequent["n"].to_numpy(), classes, after), after, least


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Every window of the texts, (past, next ids, how many are new), ``STEP_WINDOWS`` at a time.

    Windows are shuffled ``SHUFFLED`` at a time, which bounds what is in
    memory.  Few windows come again until there are ``LEAST_STEPS`` steps.
    """
    rng = np.random.default_rng(6)
    held, n, begun = [], 0, False

    def shuffled(passes: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        past, following = (np.concatenate(x) for x in zip(*held))
        held.clear()
        order = np.concatenate([rng.permutation(len(past)) for _ in range(passes)])
        for at in range(0, len(order), STEP_WINDOWS):
            some = order[at:at + STEP_WINDOWS]
            yield past[some].astype(np.int64), following[some], min(len(some), max(0, len(past) - at))

    for batch in batches:
        for at in range(0, len(batch), 64):
            past, following, _ = windows([np.frombuffer(x, np.uint16).astype(np.int64) for x in batch["ids"].slice(at, 64).to_pylist()])
            held.append((past.astype(np.uint16), following.astype(np.int32)))
            n += len(past)
            if n >= SHUFFLED:
                yield from shuffled(1)
                n, begun = 0, True
    if n:
        yield from shuffled(1 if begun else -(-LEAST_STEPS * STEP_WINDOWS // n))


def _train(batches: Iterator[pa.RecordBatch], classes: np.ndarray, after: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(i, weight, total): trained weights, ``WIDTH`` at a time, times the number of windows, and that number.

    Embeddings that the documents don't use are left out.  ``after`` counts how often each class follows each id in the whole corpus.
    """
    rates = class_rates(after)
    logs = np.log(after + rates)
    p, seen = first_weights(classes), 0
    used = np.zeros(VOCABULARY + 1, np.int64)
    first, second = ({n: np.zeros_like(x) for n, x in p.items()} for _ in range(2))
    for step, (before, target, new) in enumerate(_steps(batches), 1):
        seen += new
        target = np.where(target >= 0, classes[target], -1)
        last, own = np.minimum(before[:, WINDOW - STRIDE:], VOCABULARY - 1), np.maximum(target, 0)
        others = logs.take(last, 0)  # a token does not count as evidence for itself
        _flat(others)[np.arange(own.size), own.ravel()] = np.log(np.maximum(after[last, own] - 1, 0) + rates[own]).ravel()
        ids = np.unique(before)
        used[ids] += new
        for name, g in gradients(p, others, before, target).items():
            rows = ids if name == "embed" else slice(None)  # embeddings of other ids stay
            one, two = 0.9 * first[name][rows] + 0.1 * g[rows], 0.99 * second[name][rows] + 0.01 * g[rows] ** 2
            first[name][rows], second[name][rows] = one, two
            p[name][rows] -= np.float32(0.01) * one / (1 - 0.9**step) / (np.sqrt(two / (1 - 0.99**step)) + 1e-6)
    if seen:
        rows = np.concatenate([p[name].reshape(-1, WIDTH) for name in SHAPES])
        weight = np.concatenate((used, np.full(len(rows) - len(used), seen))).astype(np.float64)
        i = np.flatnonzero(weight)
        yield pa.record_batch([pa.array(i), pa.array(weight[i]), *(pa.array(c * weight[i]) for c in rows[i].T)],
                              ["i", "weight", *TOTALS])


def train_model(encoded: DataFrame, vocabulary: Vocabulary, after: np.ndarray, n_ids: float) -> dict[str, np.ndarray]:
    """Weights averaged over shards of about ``SHARD_IDS`` of the ``n_ids`` ids in all.

    Documents are dealt and ordered by hashes of what they hold, so the
    weights do not depend on how the table is split.
    """
    def train(rows: pa.Table) -> pa.RecordBatch | None:
        in_order = rows.select(["key", "ids"]).sort_by("key").combine_chunks()
        return next(_train(iter(in_order.to_batches()), vocabulary.classes, after), None)

    shard = F.pmod(F.xxhash64("key"), F.lit(-(-int(n_ids) // SHARD_IDS) or 1)).alias("shard")
    kind = ", ".join(["i long", "weight double", *(f"{c} double" for c in TOTALS)])
    sums = (map_groups(encoded.select(shard, "key", "ids"), "shard", train, kind)
            .groupBy("i").agg(*((F.sum(c) / F.sum("weight")).alias(c) for c in TOTALS)).toArrow())
    p = first_weights(vocabulary.classes)
    means = np.concatenate([p[n].reshape(-1, WIDTH) for n in SHAPES])
    means[sums["i"].to_numpy()] = np.stack([sums[c].to_numpy() for c in TOTALS], 1)
    starts = np.cumsum([a * b // WIDTH for a, b in SHAPES.values()])[:-1]
    return {n: x.reshape(s) for (n, s), x in zip(SHAPES.items(), np.split(means, starts))}


def log_within(before: np.ndarray, following: np.ndarray, vocabulary: Vocabulary, known: Neighbours) -> np.ndarray:
    """log10 probability of each following id in its class, after the id before it."""
    out = np.zeros(len(following))
    group = vocabulary.classes[following] - OWN_CLASSES
    some = np.flatnonzero(group >= 0)
    key = before[some] * VOCABULARY + following[some]
    count = np.zeros(len(some))
    if len(known.keys):
        at = np.minimum(np.searchsorted(known.keys, key), len(known.keys) - 1)
        count = np.where(known.keys[at] == key, known.counts[at], 0)
    out[some] = np.log10((count + PRIOR * vocabulary.within[following[some]]) / (known.totals[before[some], group[some]] + PRIOR))
    return out


def unknown_pairs(before: np.ndarray, following: np.ndarray, vocabulary: Vocabulary, known: Neighbours) -> np.ndarray:
    """Positions of the pairs that ``log_within`` took as unseen."""
    some = np.flatnonzero(vocabulary.classes[following] >= OWN_CLASSES)
    key = before[some] * VOCABULARY + following[some]
    at = np.minimum(np.searchsorted(known.keys, key), len(known.keys) - 1)
    return some[known.keys[at] != key] if len(known.keys) else some


def text_scores(ids: list[np.ndarray], vocabulary: Vocabulary, p: dict[str, np.ndarray],
                known: Neighbours, complete: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """log10 probability of each text and its end, if pairs that are not in memory were never seen; text and key of each such pair.

    If memory is ``complete``, there are none to look up.
    """
    past, following, document = windows(ids)
    out, texts, pairs = np.zeros(len(ids)), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(past), SCORED_WINDOWS):
        part, nxt = past[at:at + SCORED_WINDOWS], following[at:at + SCORED_WINDOWS]
        before = np.minimum(part[:, WINDOW - STRIDE:], VOCABULARY - 1)
        f = forward(p, known.pairs.take(before, 0), part)
        row, place = np.nonzero(nxt >= 0)
        real = nxt[row, place]
        found = ((f["scores"][row, place, vocabulary.classes[real]] - f["total"][row, place, 0]) / np.log(10)
                 + log_within(before[row, place], real, vocabulary, known))
        text = document[at:at + SCORED_WINDOWS][row]
        out += np.bincount(text, found, len(ids))
        if complete:
            continue
        unknown = unknown_pairs(before[row, place], real, vocabulary, known)
        texts.append(text[unknown])
        pairs.append(before[row, place][unknown] * VOCABULARY + real[unknown])
    return out, np.concatenate(texts), np.concatenate(pairs)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer)
    for batch in small_batches(batches, size=CHUNK_BYTES):
        texts = batch["text"].to_pylist()
        for part in chunks(texts, GROUP_BYTES):
            ids = [np.frombuffer(x, "<u4").astype(np.uint16).tobytes() for x in encoder.encode_all(texts[part])]
            n = len(ids)
            yield pa.record_batch([*(batch[c].slice(part.start, n) for c in ("row", "held_out", "key")), pa.array(ids, pa.binary())],
                                  ["row", "held_out", "key", "ids"])


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n), counted about ``GATHERED_WORDS`` at a time; only small slices of texts are taken apart at once."""
    held, gathered, texts = [], 0, 0

    def counted() -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.record_batch([pa.array(np.append(words, _END_WORD)), pa.array(np.append(n, texts))], ["word", "n"])

    for batch in small_batches(batches):
        held.append(hash_words(batch["text"].to_pylist())[0].view(np.int64))
        gathered, texts = gathered + len(held[-1]), texts + len(batch)
        if gathered > GATHERED_WORDS:
            yield counted()
            gathered = texts = 0
    if held:
        yield counted()


def _id_counts(encoded: DataFrame) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(VOCABULARY, np.int64)
        for batch in batches:
            for ids in batch["ids"].to_pylist():
                n += np.bincount(np.frombuffer(ids, np.uint16), minlength=VOCABULARY) if len(ids) > 20_000 else 0
                if len(ids) <= 20_000:
                    np.add.at(n, np.frombuffer(ids, np.uint16), 1)
            n[END] += len(batch)
        seen = np.flatnonzero(n)
        yield pa.record_batch([pa.array(seen), pa.array(n[seen])], ["id", "n"])

    sums = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(VOCABULARY)
    counts[sums["id"].to_numpy()] = sums["n"].to_numpy()
    return counts


def baseline(docs: DataFrame) -> DataFrame:
    """(row, n_tokens, n_known, train_tokens, base_score): each text as single words and an end."""
    counts = stored(docs.where("not held_out").select("text").mapInArrow(_tally, "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.where(F.col("n") >= max(1, total * FREQUENT)).orderBy("word").toArrow()  # 1 / FREQUENT rows at most
    words, n = common["word"].to_numpy(), common["n"].to_numpy()
    logs = np.log10(n + 0.5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, ids = batch["text"].to_pylist(), batch["row"].to_pylist()
            for part in chunks(texts):
                hashes, bounds = hash_words(texts[part])
                own = hashes.view(np.int64)
                document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                own = np.append(own, np.full(len(bounds) - 1, _END_WORD))
                document = np.append(document, np.arange(len(bounds) - 1))
                at = np.minimum(np.searchsorted(words, own), max(len(words) - 1, 0))
                known = words[at] == own if len(words) else np.zeros(len(own), bool)
                sums = np.bincount(document[known], logs[at[known]], len(bounds) - 1)
                found, size = (np.bincount(d, minlength=len(bounds) - 1) for d in (document[known], document))
                keys = np.array(ids[part], object)
                rare = ~known
                rows = len(bounds) - 1
                yield pa.record_batch([
                    pa.array([*keys, *keys[document[rare]]], pa.int64()),
                    pa.array(np.concatenate((np.zeros(rows, np.int64), own[rare])), mask=np.arange(rows + rare.sum()) < rows),
                    pa.array(np.concatenate((size, np.zeros(rare.sum(), np.int64)))),
                    pa.array(np.concatenate((found, np.zeros(rare.sum(), np.int64)))),
                    pa.array(np.concatenate((sums, np.zeros(rare.sum()))))], ["row", "word", "n_tokens", "n_known", "logs"])

    rows = docs.select("row", "text").mapInArrow(run, "row long, word long, n_tokens long, n_known long, logs double")
    looked_up = rows.join(counts, "word", "left").select(
        "row", "n_tokens", (F.col("n_known") + F.when(F.col("n").isNotNull(), 1).otherwise(0)).alias("n_known"),
        (F.col("logs") + F.when(F.col("word").isNull(), 0.0).otherwise(F.log10(F.coalesce("n", F.lit(0)) + 0.5))).alias("logs"))
    share = float(np.log10(total + 0.5 * (distinct + 1)))
    return looked_up.groupBy("row").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                                        F.sum("logs").alias("logs")).select(
        "row", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * share).alias("base_score"))


def score_documents(docs: DataFrame, tokenizer: str, kept_pairs: int = KEPT_PAIRS) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, the baseline's columns and ``score``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Rows
    that repeat a doc_id or have none are documents of their own.  Null and
    empty texts consist of their end only.  Scores depend neither on how the
    rows are split and ordered nor on ``kept_pairs``, the pairs of ids held in
    memory at most.
    """
    docs = numbered(docs.select(F.col("doc_id").cast("long"), "text", held_out(F.col("doc_id")).alias("held_out")))
    docs = docs.withColumnRenamed(ROW, "row")
    encoded = stored(docs.select("row", "held_out", F.xxhash64("doc_id", "text").alias("key"), "text")
                     .mapInArrow(lambda b: _encode(b, tokenizer), "row long, held_out boolean, key long, ids binary"), "ids")
    learnt = encoded.where("not held_out")
    counts = _id_counts(learnt)
    vocabulary = make_vocabulary(counts)
    pairs = count_neighbours(learnt)
    known, after, least = gather_neighbours(pairs, vocabulary.classes, kept_pairs)
    p = train_model(learnt, vocabulary, after, counts.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                some = batch.slice(at, 128)
                ids = [np.frombuffer(x, np.uint16).astype(np.int64) for x in some["ids"].to_pylist()]
                scores, text, pair = text_scores(ids, vocabulary, p, known, least == 1)
                rows = some["row"].to_numpy()
                yield pa.record_batch([
                    pa.array(np.concatenate((rows, rows[text]))),
                    pa.array(np.concatenate((np.zeros(len(rows), np.int64), pair)), mask=np.arange(len(rows) + len(pair)) < len(rows)),
                    pa.array(np.concatenate((scores, PRIOR * vocabulary.within[pair % VOCABULARY])))], ["row", "pair", "score"])

    scored = encoded.mapInArrow(run, "row long, pair long, score double")
    if least > 1:
        scored = stored(scored, "scored")
        rare = pairs.where(F.col("n") < least)
        seen = scored.where("pair is not null").join(rare, "pair").select("row", F.log10(1 + F.col("n") / F.col("score")).alias("score"))
        scored = scored.where("pair is null").select("row", "score").unionByName(seen).groupBy("row").agg(F.sum("score").alias("score"))
    scored = scored.select("row", "score")
    return docs.select("row", "doc_id", "held_out").join(scored, "row").join(baseline(docs), "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file())
