"""Scoring texts with a hierarchical Pitman-Yor word model.

Every preceding word has a restaurant whose customers are the words that followed it in training. The
first customer at a table sends one customer on to the parent restaurant, which all contexts share, so
a word that follows many different words becomes likely after any word (Teh, "A Hierarchical Bayesian
Language Model based on Pitman-Yor Processes"). Which customers share a table is sampled in sweeps, and
the tables of several samples are averaged. Before each sweep the tables of all contexts are summed and
seated in the shared restaurant, whose chances of each word go back to the contexts. The parent's base
gives each known word, and one unknown word, the same chance.

The work is dealt out by hash. Texts form chunks of a few megabytes. A chunk asks for its distinct
word pairs and words; one task holds all restaurants of a range of contexts, or a range of words, and
answers each chunk in the order it asked. So the model is never in one place, and a word that makes up
a tenth of the corpus is sent once per chunk. Contexts and words are told apart by 64-bit hashes each. Sweeps carry only the
pairs seen more than once, since a single customer always has one table.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import words
from earshot.llm.tables import free_disk, in_small_batches, read, stored

CHUNK_BYTES = 8 << 20
RANGE_BYTES, MAX_RANGES = 24 << 20, 1 << 12
#: Samples of the seating: left out at first, then averaged.
BURN_IN, SAMPLES = 2, 3
#: Concentration of a context's restaurant and of the shared one.
STRENGTH, TOP_STRENGTH = 1.0, 10.0
#: Discount of the shared restaurant.
TOP_DISCOUNT = 0.5
_HALF, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
_END, _START = np.uint64(0xE4D0FE4D0FE4D0F5), np.uint64(0x57A2757A2757A275)


@dataclass
class Tokens:
    """Words of a chunk's texts with an end after each text.

    ``word`` and ``pair`` are places among the distinct ``words`` and ``pairs``. A pair holds the place of
    its context in ``contexts`` and, in the lower half, that of its word in ``words``.
    """

    words: np.ndarray
    word: np.ndarray
    contexts: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    text: np.ndarray


def _tokens(column: pa.Array, paired: bool = True) -> Tokens:
    found, texts = [np.array([_START])], [np.zeros(0, np.int64)]
    for part in words.slices(column, lower=True):
        cut = words.cut(part)
        found.append(np.insert(words.hash_bytes(part.data, cut.starts, cut.ends), cut.offsets[1:], _END))
        texts.append(np.repeat(np.arange(len(part)) + part.first_row, np.diff(cut.offsets) + 1))
    text = np.concatenate(texts)
    distinct, word = np.unique(np.concatenate(found), return_inverse=True)
    before, word = np.where(np.diff(text, prepend=-1) > 0, word[0], word[:-1]), word[1:]
    contexts, pairs, pair = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if paired:
        # Mixing is one to one; it deals contexts out otherwise than words.
        contexts = words.mix(distinct)
        order = np.argsort(contexts)
        place = np.empty(len(order), np.uint64)
        place[order] = np.arange(len(order), dtype=np.uint64)
        contexts = contexts[order]
        pairs, pair = np.unique(place[before] << _HALF | word.astype(np.uint64), return_inverse=True)
    return Tokens(distinct, word, contexts, pairs, pair, text)


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks) if table[name].num_chunks else pa.array([], table[name].type)


def _packed(x: np.ndarray) -> bytes:
    """Bytes of numbers, all first bytes first: sorted numbers then take little room."""
    return zlib.compress(np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T).tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def _packed_pairs(tokens: Tokens, pairs: np.ndarray) -> list[bytes]:
    """Sorted pairs as hashes of their contexts, words of each, hashes of the distinct words, and each pair's among them."""
    context = (pairs >> _HALF).astype(np.int64)
    begins = np.flatnonzero(np.diff(context, prepend=-1))
    word, at = np.unique(pairs & _LOW, return_inverse=True)
    return [_packed(tokens.contexts[context[begins]]), _packed(np.diff([*begins, len(pairs)]).astype(np.uint32)), _packed(tokens.words[word.astype(np.int64)]), _packed(at.astype(np.uint32))]


def _unpacked_pairs(packed: list[list[bytes]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct words of all lists, and each list's pairs of places among all contexts and those words."""
    kinds = (np.uint64, np.uint32, np.uint64, np.uint32)
    contexts, lengths, own, places = ([_unpacked(p[i], kind) for p in packed] for i, kind in enumerate(kinds))
    context = np.unique(np.concatenate(contexts), return_inverse=True)[1].astype(np.uint64)
    word, at = np.unique(np.concatenate(own), return_inverse=True)
    context, at = (np.split(x, np.cumsum([len(y) for y in of])[:-1]) for x, of in ((context, contexts), (at.astype(np.uint64), own)))
    return word, [np.repeat(c, n) << _HALF | w[i] for c, n, w, i in zip(context, lengths, at, places)]


_ASK = "chunk long, kind int, range int, keys array<binary>, counts binary"


def _limits(ranges: int) -> np.ndarray:
    return np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)


def _ask(kind: int, ranges: int) -> Callable[[pa.Table], pa.Table]:
    """A chunk's distinct pairs (kind 0) or words (kind 1) by range, with their number in training texts."""

    def ask(chunk: pa.Table) -> pa.Table:
        tokens, learn = _tokens(_column(chunk, "text"), kind == 0), np.asarray(_column(chunk, "learn"))
        distinct, at = ((tokens.pairs, tokens.pair), (tokens.words, tokens.word))[kind]
        counts = np.bincount(at, learn[tokens.text], len(distinct)).astype(np.uint32)
        cuts = np.searchsorted((tokens.contexts, tokens.words)[kind], _limits(ranges))
        if kind == 0:
            cuts = np.searchsorted(distinct, cuts.astype(np.uint64) << _HALF)
        rows = [(chunk["chunk"][0].as_py(), kind, i, [_packed(k)] if kind else _packed_pairs(tokens, k), _packed(c)) for i, (k, c) in enumerate(zip(np.split(distinct, cuts), np.split(counts, cuts))) if len(k)]
        return pa.table(dict(zip(("chunk", "kind", "range", "keys", "counts"), map(list, zip(*rows)))),
                        pa.schema([("chunk", pa.int64()), ("kind", pa.int32()), ("range", pa.int32()), ("keys", pa.list_(pa.binary())), ("counts", pa.binary())]))

    return ask


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their total counts, and the place of every given key among them."""
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)), at


def seat(customers: np.ndarray, parent: np.ndarray, room: np.ndarray, discount: float, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat the customers of each dish one by one: number of tables, and log weight of the outcome.

    ``parent`` is the dish's chance in the parent restaurant, ``room`` the weight of new tables in its
    own. Later customers, who seldom open a table, come in growing parties.
    """
    tables, weight = np.minimum(customers, 1.0), np.zeros(len(customers))
    seated, party = 1, 1
    active = np.flatnonzero(customers > 1)
    while len(active):
        come = np.minimum(party, customers[active] - seated)
        new = room[active] * parent[active]
        all_ = new + seated + (come - 1) / 2 - discount * tables[active]
        opened = random.random(len(active)) < new / all_ if party == 1 else np.minimum(random.poisson(come * new / all_), come)
        tables[active] += opened
        weight[active] += come * np.log(all_)
        seated += party
        party = 1 if seated < 32 else seated // 4
        active = active[customers[active] > seated]
    return tables, weight


def shared_tables(customers: np.ndarray, model: Seating, random: np.random.Generator, samples: int = 1) -> np.ndarray:
    """Tables of each word in the shared restaurant, averaged over samples."""
    parent, room = np.full(len(customers), 1 / (model.words + 1)), np.full(len(customers), TOP_STRENGTH + TOP_DISCOUNT * model.shared)
    tables, weight, mean = np.minimum(customers, 1.0), np.full(len(customers), np.inf), np.zeros(len(customers))
    for sweep in range(BURN_IN + samples):
        tables, weight = _accepted(tables, weight, *seat(customers, parent, room, TOP_DISCOUNT, random), random)
        mean += tables / samples * (sweep >= BURN_IN)
    return mean


def _accepted(tables: np.ndarray, weight: np.ndarray, drawn: np.ndarray, drawn_weight: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Accept a dish's new seating by how likely it makes the customers' choice of that dish."""
    take = np.isinf(weight) | ~(np.log(random.random(len(tables))) > drawn_weight - weight)
    return np.where(take, drawn, tables), np.where(take, drawn_weight, weight)


@dataclass(frozen=True)
class Seating:
    """Corpus-wide numbers: discount of the contexts, distinct words, and all tables of contexts and of the shared restaurant."""

    discount: float
    words: float
    tables: float
    shared: float


#: Rows of the sweeps. To a range of contexts: its pairs (kind 0), chances of its words (3), its tables (4);
#: to a range of words: tables in the range ``at`` of contexts (1), tables of single customers (2).
_SEATS = "kind int, range int, at int, parts array<binary>, sums array<double>"


def _seats(rows: list[tuple]) -> pa.Table:
    kinds = {"kind": pa.int32(), "range": pa.int32(), "at": pa.int32(), "parts": pa.list_(pa.binary()), "sums": pa.list_(pa.float64())}
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


def _by_range(kind: int, at: int, word: np.ndarray, tables: np.ndarray, ranges: int) -> list[tuple]:
    cuts = np.searchsorted(word, _limits(ranges))
    return [(kind, i, at, [_packed(w), _packed(t.astype(np.uint32))], None) for i, (w, t) in enumerate(zip(np.split(word, cuts), np.split(tables, cuts))) if len(w)]


def _of_kind(rows: pa.Table, kind: int) -> pa.Table:
    return rows.filter(pa.array(np.asarray(rows["kind"]) == kind)).sort_by("at")


def _learnt(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of training texts with their number, by range of contexts."""
    ask = _ask(0, ranges)

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) > CHUNK_BYTES:
                yield from ask(pa.Table.from_batches(held)).to_batches()
                held = []
        if sum(map(len, held)):
            yield from ask(pa.Table.from_batches(held)).to_batches()

    return learnt


def _open(ranges: int) -> Callable[[pa.Table], pa.Table]:
    """A range's pairs with several customers, each at one table, and the tables of its single customers."""

    def open_(asked: pa.Table) -> pa.Table:
        place = asked["range"][0].as_py()
        word, keys = _unpacked_pairs(asked["keys"].to_pylist())
        pairs, customers, _ = _summed(keys, [_unpacked(c.as_py(), np.uint32) for c in asked["counts"]])
        context, of = (pairs >> _HALF).astype(np.int64), (pairs & _LOW).astype(np.int64)
        single, many = customers == 1, customers > 1
        used, context_at = np.unique(context[many], return_inverse=True)
        own, word_at = np.unique(of[many], return_inverse=True)
        alone = np.bincount(context, single)[used]
        parts = [_packed(word[own]), *(_packed(x.astype(np.uint32)) for x in (word_at, context_at, customers[many], alone))]
        return _seats([(0, place, 0, parts, [single.sum(), (customers == 2).sum(), len(pairs)]),
                       *_by_range(1, place, word[own], np.bincount(word_at, minlength=len(own)), ranges),
                       *_by_range(2, place, word, np.bincount(of, single, len(word)), ranges)])

    return open_


def _known(rows: pa.Table) -> pa.Table:
    """All words of a range with the tables of their single customers, and the number of words."""
    parts = rows["parts"].to_pylist()
    word, tables, _ = _summed([_unpacked(w, np.uint64) for w, _ in parts], [_unpacked(t, np.uint32) for _, t in parts])
    return _seats([(2, rows["range"][0].as_py(), 0, [_packed(word), _packed(tables.astype(np.uint32))], [len(word)])])


def _share(sweep: int, model: Seating) -> Callable[[pa.Table], pa.Table]:
    """Seat a range of words in the shared restaurant, and tell each range of contexts the chances of its words."""

    def share(rows: pa.Table) -> pa.Table:
        place, asks = rows["range"][0].as_py(), _of_kind(rows, 1)
        word, customers = (_unpacked(x, kind) for x, kind in zip(_of_kind(rows, 2)["parts"][0].as_py(), (np.uint64, np.uint32)))
        spots = [np.searchsorted(word, _unpacked(w, np.uint64)) for w, _ in asks["parts"].to_pylist()]
        customers = customers.astype(float)
        for spot, (_, tables) in zip(spots, asks["parts"].to_pylist()):
            customers[spot] += _unpacked(tables, np.uint32)
        tables = shared_tables(customers, model, np.random.default_rng([1, sweep, place]))
        chance = (customers - TOP_DISCOUNT * tables + (TOP_STRENGTH + TOP_DISCOUNT * model.shared) / (model.words + 1)) / (TOP_STRENGTH + model.tables)
        return _seats([(3, place, -1, [], [tables.sum()]), *((3, at.as_py(), place, [_short(chance[spot])], None) for at, spot in zip(asks["at"], spots))])

    return share


def _sweep(sweep: int, model: Seating, ranges: int) -> Callable[[pa.Table], pa.Table]:
    """Seat the customers of a range of contexts anew."""

    def seated(rows: pa.Table) -> pa.Table:
        place, chances, pairs, before = rows["range"][0].as_py(), _of_kind(rows, 3), _of_kind(rows, 0), _of_kind(rows, 4)
        shared = sum(x[0] for x in chances["sums"].to_pylist() if x)
        if not len(pairs):
            return _seats([(4, place, 0, None, [0.0, shared])])
        packed = pairs["parts"][0].as_py()
        word, (at, context, customers, alone) = _unpacked(packed[0], np.uint64), (_unpacked(x, np.uint32).astype(np.int64) for x in packed[1:])
        parent = np.concatenate([np.zeros(0, np.float32), *(_unpacked(p[0], np.float32) for p in chances["parts"].to_pylist() if p)])[at].astype(float)
        tables, weight, total = np.ones(len(at)), np.full(len(at), np.inf), np.zeros(len(at))
        if len(before):
            tables, weight, total = (_unpacked(x, np.uint32).astype(float) for x in before["parts"][0].as_py())
            weight /= 256
        random = np.random.default_rng([0, sweep, place])
        room = (STRENGTH + model.discount * (alone + np.bincount(context, tables, len(alone))))[context]
        tables, weight = _accepted(tables, weight, *seat(customers, parent, room, model.discount, random), random)
        total += tables * (sweep >= BURN_IN)
        # Weights are sums of logarithms of numbers near or above one; 1/256 is exact enough to compare them.
        parts = [_packed(x.astype(np.uint32)) for x in (tables, np.maximum(np.rint(weight * 256), 0), total)]
        return _seats([(4, place, 0, parts, [tables.sum(), shared]), *_by_range(1, place, word, np.bincount(at, tables, len(word)), ranges)])

    return seated


def _sampled(texts: DataFrame, ranges: int) -> tuple[DataFrame, Seating]:
    """Tables of all pairs with several customers, summed over the samples, by range of contexts."""

    def sums(rows: DataFrame, n: int) -> list[float]:
        return [x or 0.0 for x in rows.agg(*(F.sum(F.col("sums")[i]) for i in range(n))).first()]

    opened = stored(texts.mapInArrow(_learnt(ranges), _ASK).groupBy("range").applyInArrow(_open(ranges), _SEATS))
    free_disk(texts.sparkSession)  # the shuffled pairs
    pairs, state = opened.where("kind = 0"), opened.where("kind in (1, 4)")
    known = stored(opened.where("kind = 2").groupBy("range").applyInArrow(_known, _SEATS))
    (once, twice, n_pairs), (n_words,) = sums(pairs, 3), sums(known, 1)
    discount, single = float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95)), once
    model = Seating(discount, n_words, n_pairs, n_words)
    for sweep in range(BURN_IN + SAMPLES if n_words else 0):
        chances = known.union(state.where("kind = 1")).groupBy("range").applyInArrow(_share(sweep, model), _SEATS)
        state = stored(pairs.union(state.where("kind = 4")).union(chances).groupBy("range").applyInArrow(_sweep(sweep, model, ranges), _SEATS))
        tables, shared = sums(state.where("kind = 4"), 2)
        free_disk(texts.sparkSession)  # what the sweep before left
        model = Seating(discount, n_words, single + tables, shared)
    return state.where("kind = 4 and parts is not null"), model


_ANSWER = "chunk long, kind int, range int, keys array<binary>, counts binary, tables binary, sums array<double>"


def _answers(rows: list[tuple]) -> pa.Table:
    kinds = {"chunk": pa.int64(), "kind": pa.int32(), "range": pa.int32(), "keys": pa.list_(pa.binary()), "counts": pa.binary(), "tables": pa.binary(), "sums": pa.list_(pa.float64())}
    return pa.table({name: pa.array([r[i] if i < len(r) else None for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


def _short(x: np.ndarray) -> bytes:
    """Packed numbers with four significant digits."""
    return _packed((x.astype(np.float32).view(np.uint32) + np.uint32(1 << 9) & np.uint32(0xFFFFFC00)).view(np.float32))


def _serve(ranges: int, model: Seating) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Answers on pairs (kind 0: own part and parent's part) and, for the words' ranges, their tables (kind 2)."""

    def serve(asked: pa.Table, seats: pa.Table) -> pa.Table:
        if not len(asked):
            return _answers([])
        word, keys = _unpacked_pairs(asked["keys"].to_pylist())
        pairs, customers, at = _summed(keys, [_unpacked(c.as_py(), np.uint32) for c in asked["counts"]])
        tables, context = np.minimum(customers, 1.0), (pairs >> _HALF).astype(np.int64)
        if len(seats):
            tables[customers > 1] = _unpacked(seats["parts"][0].as_py()[2], np.uint32) / SAMPLES
        total = STRENGTH + np.bincount(context, customers)
        own = (customers - model.discount * tables) / total[context]
        up = ((STRENGTH + model.discount * np.bincount(context, tables)) / total)[context]
        places = np.split(at, np.cumsum([len(k) for k in keys])[:-1])
        place = asked["range"][0].as_py()
        rows = [(c.as_py(), 0, place, None, _short(own[p]), _short(up[p])) for c, p in zip(asked["chunk"], places)]
        sums = np.bincount((pairs & _LOW).astype(np.int64), tables, len(word)).astype(np.float32)
        cuts = np.searchsorted(word, _limits(ranges))
        rows += [(None, 2, i, [_packed(w)], None, _packed(t)) for i, (w, t) in enumerate(zip(np.split(word, cuts), np.split(sums, cuts))) if len(w)]
        return _answers(rows)

    return serve


def _count(model: Seating) -> Callable[[pa.Table], pa.Table]:
    """Answers on words (kind 1: training count, and tables of contexts less the shared restaurant's discount) and this range's sums (kind 3)."""

    def count(asked: pa.Table) -> pa.Table:
        kinds = np.asarray(asked["kind"])
        asks, sent = asked.filter(pa.array(kinds == 1)), asked.filter(pa.array(kinds == 2))
        keys = [_unpacked(k, np.uint64) for k, in asks["keys"].to_pylist()]
        if not keys:
            return _answers([])
        word, counts, at = _summed(keys, [_unpacked(c.as_py(), np.uint32) for c in asks["counts"]])
        tables = np.zeros(len(word))
        if len(sent):
            known, sums, _ = _summed([_unpacked(k, np.uint64) for k, in sent["keys"].to_pylist()], [_unpacked(t.as_py(), np.float32) for t in sent["tables"]])
            spot = np.minimum(np.searchsorted(known, word), len(known) - 1)
            tables = np.where((known[spot] == word) & (counts > 0), sums[spot], 0)
        place = asked["range"][0].as_py()
        shared = shared_tables(np.rint(tables), model, np.random.default_rng([2, place]), SAMPLES)
        parts = np.split(at, np.cumsum([len(k) for k in keys])[:-1])
        rows = [(c.as_py(), 1, place, None, _packed(counts[p].astype(np.uint32)), _packed((tables - TOP_DISCOUNT * shared)[p].astype(np.float32))) for c, p in zip(asks["chunk"], parts)]
        return _answers([*rows, (None, 3, place, None, None, None, [counts.sum(), (counts > 0).sum(), tables.sum(), shared.sum()])])

    return count


def _score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of a chunk's texts from the answers on its pairs and words, which come in order of range."""
    if not len(chunk):
        return pa.table({n: pa.array([], t) for n, t in zip(_SCORES, (chunk.schema.field("id").type, pa.bool_(), *(pa.int64(),) * 3, *(pa.float64(),) * 2))})
    tokens, answers = _tokens(_column(chunk, "text")), answers.sort_by("range")
    kinds = np.asarray(answers["kind"])
    n, distinct, tables, shared_total = answers["sums"][0].as_py()

    def of(kind: int, name: str, number: type, keys: np.ndarray) -> np.ndarray:
        some = answers.filter(pa.array(kinds == kind))[name]
        return np.concatenate([_unpacked(x.as_py(), number) for x in some])[keys].astype(float)

    own, up = of(0, "counts", np.float32, tokens.pair), of(0, "tables", np.float32, tokens.pair)
    seen, shared = of(1, "counts", np.uint32, tokens.word), of(1, "tables", np.float32, tokens.word)
    top = (shared + (TOP_STRENGTH + TOP_DISCOUNT * shared_total) / (distinct + 1)) / (TOP_STRENGTH + tables)

    def by_text(x: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.text, x, len(chunk))

    count = by_text(np.ones(len(tokens.text)))
    values = (_column(chunk, "id"), _column(chunk, "learn"), count.astype(np.int64), by_text(seen > 0).astype(np.int64), np.full(len(chunk), n, np.int64),
              by_text(np.log10(seen + 1)) - count * np.log10(n + distinct + 1), by_text(np.log10(own + up * top)))
    return pa.table(dict(zip(_SCORES, values)))


_SCORES = ("id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def scored(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score of every text by a model of those where ``learn`` is true.

    Returns ``id_col, learn, n_tokens, n_known, train_tokens, base_score, score``: tokens are lower-case
    words and one end; ``base_score`` is the log10 probability by smoothed word counts, ``score`` that
    by the model. Perplexity is 10 to the power of ``-score / n_tokens``. Null and empty texts are
    their end alone; repeated rows are learnt and scored each; without training texts all words are
    equally unknown.
    """
    rows = in_small_batches(docs).select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, ranges = size // CHUNK_BYTES + 1, min(MAX_RANGES, size // RANGE_BYTES + 4)
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)))
    seats, model = _sampled(dealt.where("learn").select("chunk", "learn", "text"), ranges)
    texts = dealt.groupBy("chunk")
    # Answers on pairs are kept before words are asked for: pairs take more disk than anything else, and can go now.
    served = stored(texts.applyInArrow(_ask(0, ranges), _ASK).groupBy("range").cogroup(seats.groupBy("range")).applyInArrow(_serve(ranges, model), _ANSWER))
    del seats
    free_disk(docs.sparkSession)
    words_asked = texts.applyInArrow(_ask(1, ranges), _ASK).selectExpr("*", "cast(null as binary) tables", "cast(null as array<double>) sums")
    counted = words_asked.union(served.where("kind = 2")).groupBy("range").applyInArrow(_count(model), _ANSWER)
    sums = counted.where("kind = 3").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(4))).alias("sums"))
    answers = served.where("kind = 0").union(counted.where("kind = 1")).withColumn("sums", sums.scalar())
    shape = f"id {rows.schema['id'].dataType.simpleString()}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.cogroup(answers.groupBy("chunk")).applyInArrow(_score, shape).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; one in seven is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return scored(read(spark, source_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
