"""A hierarchical Pitman-Yor language model of a corpus.

Words are drawn from nested Chinese restaurants. Each document is one: a word is repeated
from the document so far or drawn from the restaurant of the word before it. That one repeats
what followed the same word in other documents or draws from the restaurant that all words share,
which repeats words of the corpus or asks for a new one, spelled letter by letter: the
restaurant of two preceding letters shares, with all that have the same last letter, the
restaurant of that letter as its parent, and these share the one of all letters. So common
words get about their frequency, and words never seen get a probability as well.

In a document, each pair of neighbouring words has one table. All other tables are seated by Gibbs
sampling. In a sweep every word's customers are seated anew, given the totals and the spelling of the
sweep before; probabilities are averaged over the last sweeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import dealt, discard, packed, stored, unpacked
from stockflow.llm.text import U64, RunHasher, Words, mix, slices
from stockflow.sources.tables import table_path

#: Discount and strength of the restaurants of documents, of preceding words, of all words, and of letter contexts.
DOCUMENT, CONTEXT, CORPUS, LETTER = (0.95, 10.0), (0.8, 10.0), (0.8, 10.0), (0.5, 1.0)
SWEEPS, BURN_IN = 4, 2
#: Tokens of the documents that are counted and scored together.
BLOCK_TOKENS = 1_200_000
#: Words and pairs are dealt to this many parts, and one more for so many blocks.
LEAST_PARTS, BLOCKS_PER_PART = 64, 8
#: The word that ends every text and stands before its first word; it holds white space, so no other is equal to it.
END = b"\n"


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Sample how many tables serve each dish.

    ``fresh`` is the weight of opening a table for it. Beyond twenty customers they come in groups of
    a twentieth of those there. Random numbers follow from ``seeds``, so a task that runs
    again finds the same.
    """
    tables = (customers > 0).astype(np.float64)
    seated, step = tables.copy(), 0
    while len(going := np.flatnonzero(customers > seated)):
        step += 1
        group = np.minimum(np.maximum(1, seated[going] // 20), customers[going] - seated[going])
        chance = fresh[going] / (fresh[going] + seated[going] - discount * tables[going])
        luck = (mix(seeds[going] + U64(step)) >> U64(11)).astype(np.float64) / (1 << 53)
        tables[going] += np.floor(group * chance + luck)
        seated[going] += group
    return tables


class Spelling:
    """Letter restaurants; letters are the bytes of words, and a space stands before and after."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, seed: int):
        """``codes`` holds two letters of context and the letter after them, a byte each."""
        letters = np.stack([codes >> 16, (codes >> 8) & 255, codes & 255]).astype(np.int64)
        used = np.unique(np.r_[letters.ravel(), 32])
        self.number = np.zeros(256, np.int64)
        self.number[used] = np.arange(1, len(used) + 1)
        size = len(used) + 1
        customers = np.zeros((size, size, size))
        np.add.at(customers, tuple(self.number[letters]), counts)
        # Tables of longer contexts are customers of the shorter ones.
        opened = [np.minimum(customers, 1)]
        for _ in range(2):
            opened.append(np.minimum(opened[-1].sum(axis=0), 1))
        for sweep in range(5):
            _, fresh = self._chances(customers, opened)
            for order in range(3):
                guests = opened[order - 1].sum(axis=0) if order else customers
                at = np.nonzero(guests)
                place = np.ravel_multi_index(at, guests.shape).astype(U64)
                again = np.zeros_like(guests)
                again[at] = seat(guests[at], np.broadcast_to(fresh[order], guests.shape)[at], LETTER[0],
                                 mix(place + U64(1 + 97 * seed + 7 * sweep + order)))
                opened[order] = again
        chances, _ = self._chances(customers, opened)
        # Letters that no word has so far share what the alphabet leaves to new ones.
        self.log = np.log(chances).astype(np.float32)

    @staticmethod
    def _chances(customers: np.ndarray, opened: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each letter's probability after two others, and every context's weight of opening a table for it."""
        discount, strength = LETTER
        chance, fresh = np.full(len(customers), 1 / 257), []
        for order in (2, 1, 0):
            guests = opened[order - 1].sum(axis=0) if order else customers
            fresh.insert(0, (strength + discount * opened[order].sum(axis=-1, keepdims=True)) * chance)
            chance = (guests - discount * opened[order] + fresh[0]) / (strength + guests.sum(axis=-1, keepdims=True))
        return chance, fresh

    def __call__(self, words: pa.Array) -> np.ndarray:
        """The logarithm of every word's probability."""
        letters, bounds = _spelled(words)
        number = self.number[letters]
        each = self.log[number[:-2], number[1:-1], number[2:]].astype(np.float64)
        return np.add.reduceat(np.r_[each, 0.0, 0.0], bounds[:-1])[:len(words)] - _padding(each, bounds)


def _padding(each: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the two terms between one word's end and the next word's first letter."""
    padded = np.r_[each, 0.0, 0.0]
    return padded[bounds[1:] - 2] + padded[bounds[1:] - 1]


def _spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words, each with two spaces before and one behind, and where each begins."""
    column = words.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    size = np.diff(offsets)
    bounds = np.r_[0, np.cumsum(size + 3)]
    letters = np.full(bounds[-1], 32, np.uint8)
    letters[np.arange(len(data)) + np.repeat(3 * np.arange(len(size)) + 2, size)] = data
    return letters, bounds


@dataclass
class Sweep:
    """What the words' probabilities need from one state of the sampler."""

    number: int
    customers: float
    tables: float
    spelling: Spelling | None

    def new_word(self, words: pa.Array) -> np.ndarray:
        """Probability that a new table serves each word."""
        if self.spelling is None:
            return np.full(len(words), 1e-6)
        return np.exp(self.spelling(words))

    def seats(self, words: pa.Array, guests: np.ndarray, base: np.ndarray) -> np.ndarray:
        discount, strength = CORPUS
        return seat(guests, (strength + discount * self.tables) * base, discount,
                    _keys(words) + U64(self.number * 1_000_003))

    def chances(self, words: pa.Array, guests: np.ndarray) -> np.ndarray:
        """Each word's probability in the restaurant that all words share."""
        discount, strength = CORPUS
        base = self.new_word(words)
        repeated = guests - discount * self.seats(words, guests, base)
        return (repeated + (strength + discount * self.tables) * base) / (strength + self.customers)


def _keys(words: pa.Array) -> np.ndarray:
    letters, bounds = _spelled(words)
    return RunHasher()(letters.astype(U64), bounds[:-1], bounds[1:])


_BLOCK = ("block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, tokens binary, "
          "words array<string>, counts array<long>")


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that hold many documents as word numbers, with the block's own vocabulary and counts."""
    hasher, part, held = RunHasher(), 0, []
    for batch in (rows for whole in batches for rows in slices(whole, "text")):
        words = Words(batch["text"])
        held.append((batch.drop_columns("text"), words, words.hashes(hasher)))
        if sum(len(w) for _, w, _ in held) >= BLOCK_TOKENS:
            yield _block(held, part)
            held, part = [], part + 1
    if held:
        yield _block(held, part)


def _block(held: list, part: int) -> pa.RecordBatch:
    lengths = np.concatenate([w.counts() for _, w, _ in held])
    hashes = np.concatenate([h for *_, h in held])
    known, first, index = np.unique(hashes, return_index=True, return_inverse=True)
    start, end = np.concatenate([w.start for _, w, _ in held]), np.concatenate([w.end for _, w, _ in held])
    shift = np.repeat(np.cumsum([0, *(len(w.data) for _, w, _ in held[:-1])]), [len(w) for _, w, _ in held])
    data = np.concatenate([w.data for _, w, _ in held])
    begin, size = (start + shift)[first], (end - start)[first]
    bounds = np.r_[0, np.cumsum(size)]
    letters = data[np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], size)]
    names = pa.LargeStringArray.from_buffers(len(known), pa.py_buffer(bounds), pa.py_buffer(letters)).cast(pa.string())

    names = pa.concat_arrays([names, pa.array([END.decode()])])

    held_out = pa.concat_arrays([b["held_out"] for b, *_ in held])
    learns = ~held_out.to_numpy(zero_copy_only=False)
    counts = np.r_[np.bincount(index[np.repeat(learns, lengths)], minlength=len(known)), learns.sum()]
    row = {"block": TaskContext.get().partitionId() << 32 | part,
           "doc_ids": pa.concat_arrays([b["doc_id"] for b, *_ in held]).to_pylist(), "held_out": held_out.to_pylist(),
           "lengths": lengths.astype(np.int32), "tokens": packed(index.astype(np.uint32)), "words": names, "counts": counts}
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(),
             pa.list_(pa.string()), pa.list_(pa.int64())]
    arrays = [_one(v, k) if pa.types.is_list(k) else pa.array([v], k) for v, k in zip(row.values(), kinds)]
    return pa.RecordBatch.from_arrays(arrays, names=list(row))


def _one(values, kind: pa.DataType) -> pa.ListArray:
    values = values if isinstance(values, pa.Array) else pa.array(values, kind.value_type)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


#: What parts of the work tell each other: packed arrays, and words where they are needed.
_MESSAGE = "kind string, to long, source long, words array<string>, data array<binary>"
_MESSAGE_TYPE = pa.schema([("kind", pa.string()), ("to", pa.int64()), ("source", pa.int64()),
                           ("words", pa.list_(pa.string())), ("data", pa.list_(pa.binary()))])


class _Outbox:
    """Messages that become rows together."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.words: list[pa.Array | None] = []

    def add(self, kind: str, to: int, source: int, *data: np.ndarray, words: pa.Array | None = None) -> None:
        self.rows.append((kind, to, source, [packed(x) for x in data]))
        self.words.append(words)

    def table(self) -> pa.Table:
        kind, to, source, data = zip(*self.rows) if self.rows else ((),) * 4
        bounds = np.cumsum([0, *(0 if w is None else len(w) for w in self.words)])
        words = pa.concat_arrays([pa.array([], pa.string()), *(w.cast(pa.string()) for w in self.words if w is not None)])
        return pa.Table.from_arrays([
            pa.array(kind, pa.string()), pa.array(to, pa.int64()), pa.array(source, pa.int64()),
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), pa.array(data, pa.list_(pa.binary()))],
            schema=_MESSAGE_TYPE)


def _read(messages: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Receiver, sender and arrays of every message."""
    for to, source, data in zip(*(messages[c].to_pylist() for c in ("to", "source", "data"))):
        yield to, source, [unpacked(x) for x in data]


def _send_words(parts: int):
    """Deal the words of each block to the parts of the vocabulary."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words, counts, out = batch["words"][i].values, batch["counts"][i].values.to_numpy(), _Outbox()
                for part, place in dealt(_keys(words) % U64(parts), parts):
                    out.add("words", part, batch["block"][i].as_py(), place, counts[place], words=words.take(pa.array(place)))
                yield from out.table().to_batches()
    return send


def _number_words(rows: pa.Table) -> pa.Table:
    """Number the words of a part of the vocabulary, add up their counts and tell each block its words' numbers."""
    rows, out = rows.sort_by("source"), _Outbox()
    coded = pa.chunked_array([w.flatten() for w in rows["words"].chunks]).combine_chunks().dictionary_encode()
    received = list(_read(rows))
    number = coded.indices.to_numpy().astype(np.int64)
    total = np.bincount(number, np.concatenate([counts for *_, (_, counts) in received])).astype(np.int64)
    out.add("vocabulary", received[0][0], 0, total, words=coded.dictionary)
    at = 0
    for part, block, (place, _) in received:
        out.add("numbers", part, block, place, number[at:at + len(place)])
        at += len(place)
    return out.table()


class _Pairs:
    """A block's tokens with the end of each text, and its pairs of neighbouring words.

    Token ``i`` is word ``tokens[i]`` of text ``text[i]`` and makes up pair ``pair[i]`` with the word before it.
    Pair ``p`` is of words ``before[p]`` and ``word[p]`` and occurs in ``documents[p]`` texts that are learned from.
    """

    def __init__(self, lengths: pa.Array, held_out: pa.Array, tokens: bytes, end: int):
        self.lengths = lengths.to_numpy().astype(np.int64) + 1
        self.bounds = np.r_[0, np.cumsum(self.lengths)]
        self.tokens = np.full(self.bounds[-1], end, np.int64)
        inner = np.ones(len(self.tokens), bool)
        inner[self.bounds[1:] - 1] = False
        self.tokens[inner] = unpacked(tokens)
        self.text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        # The word before a text's first is the end of the text before it.
        codes, self.pair = np.unique(np.r_[end, self.tokens[:-1]] * (end + 1) + self.tokens, return_inverse=True)
        self.before, self.word = codes // (end + 1), codes % (end + 1)
        learned = ~held_out.to_numpy(zero_copy_only=False)[self.text]
        found = np.sort(self.pair[learned] * len(self.lengths) + self.text[learned])
        found = found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found
        self.documents = np.bincount(found // len(self.lengths), minlength=len(codes))


def _block_pairs(block: pa.Table, words: int) -> _Pairs:
    return _Pairs(block["lengths"][0].values, block["held_out"][0].values, block["tokens"][0].as_py(), words - 1)


def _send_pairs(parts: int):
    """Deal a block's pairs to the parts that count them; a pair is the numbers of its words, 32 bits each."""
    def send(block: pa.Table, numbers: pa.Table) -> pa.Table:
        received, out = list(_read(numbers)), _Outbox()
        number = np.empty(sum(len(place) for *_, (place, _) in received), np.int64)
        for part, _, (place, found) in received:
            number[place] = found * parts + part
        pairs = _block_pairs(block, len(number))
        codes = number[pairs.before] << 32 | number[pairs.word]
        for part, place in dealt(mix(codes.view(U64)) % U64(parts), parts):
            out.add("pairs", part, block["block"][0].as_py(), place, codes[place], pairs.documents[place])
        return out.table()
    return send


def _ends(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of pairs, and which of them each pair's first and second are."""
    words, index = np.unique(np.r_[codes >> 32, codes & 0xFFFFFFFF], return_inverse=True)
    return words, index[:len(codes)], index[len(codes):]


def _count_pairs(parts: int):
    """Count in how many documents each pair of a part is.

    ``seated`` keeps the pairs that several documents have, ``wanted`` which of them each block has, and
    ``counts`` goes to their words.
    """
    def count(rows: pa.Table) -> pa.Table:
        received, out = list(_read(rows)), _Outbox()
        part = received[0][0]
        codes, index = np.unique(np.concatenate([codes for *_, (_, codes, _) in received]), return_inverse=True)
        customers = np.bincount(index, np.concatenate([documents for *_, (*_, documents) in received])).astype(np.int64)
        several = customers > 1
        out.add("seated", part, part, codes[several], customers[several], np.zeros(several.sum(), np.int64))
        position, at = np.where(several, np.cumsum(several) - 1, -1), 0
        for _, block, (place, _, documents) in received:
            own = index[at:at + len(place)]
            at += len(place)
            # A block knows by itself of pairs that only one of its own documents has.
            elsewhere = several[own] | ((customers[own] == 1) & (documents == 0))
            out.add("wanted", part, block, place[elsewhere], position[own[elsewhere]])
        learned = customers > 0
        words, before, after = _ends(codes[learned])
        customers, once = customers[learned], ~several[learned]
        sums = [np.bincount(end, weight, len(words)).astype(np.int64) for end, weight in (
            (before, customers), (before, once), (after, once), (before, ~once), (after, ~once))]
        for to, at in dealt(words % parts, parts):
            out.add("counts", to, part, words[at] // parts, *(x[at] for x in sums))
        return out.table()
    return count


def _first_state(vocabulary: pa.Table, counts: pa.Table) -> pa.Table:
    """A part of the vocabulary when every pair has one table.

    Its arrays are each word's total, its customers, and tables of pairs that one document has, in its own restaurant and
    in others; then which words the parts of pairs ask for, and those parts; then, for each sweep, the tables that
    serve the word elsewhere and those in its own restaurant.
    """
    (part, _, (total,)), = _read(vocabulary)
    sums, asked, asking, out = np.zeros((5, len(total)), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], _Outbox()
    for _, source, (word, *found) in _read(counts.sort_by("source")):
        sums[:, word] += found
        asked.append(word[found[3] + found[4] > 0])
        asking.append(np.full(len(asked[-1]), source))
    customers, opened_once, guests_once, opened, guests = sums
    out.add("state", part, part, total, customers, opened_once, guests_once, np.concatenate(asked), np.concatenate(asking),
            guests + guests_once, opened + opened_once, words=vocabulary["words"][0].values)
    return out.table()


def _states(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for i, (part, _, data) in enumerate(_read(batch)):
            yield part, batch["words"][i].values, data


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, (total, *_, guests, _) in _states(batches):
        yield pa.RecordBatch.from_pydict({"known": [int((total > 0).sum())], "total": [int(total.sum())], "guests": [float(guests.sum())]})


def _send_chances(sweep: Sweep, parts: int):
    """Tell the parts of pairs what they need of their words."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, (_, _, _, _, asked, asking, *_, guests, opened) in _states(batches):
            chance, keys, out = sweep.chances(words, guests), _keys(words), _Outbox()
            for to, at in dealt(asking, parts):
                word = asked[at]
                out.add("chances", to, part, keys[word], opened[word], chance[word])
            yield from out.table().to_batches()
    return send


def _seat_pairs(number: int, settled: bool, parts: int):
    """Seat the customers of words in the restaurants of the words before them, and tell the words."""
    def add(pairs: pa.Table, chances: pa.Table) -> pa.Table:
        (part, _, (codes, customers, all_tables)), = _read(pairs)
        words, before, after = _ends(codes)
        keys, opened, chance, out = np.zeros(len(words), U64), np.zeros(len(words)), np.zeros(len(words)), _Outbox()
        places = dict(dealt(words % parts, parts))
        for _, source, told in _read(chances):
            keys[places[source]], opened[places[source]], chance[places[source]] = told
        discount, strength = CONTEXT
        tables = seat(customers.astype(float), (strength + discount * opened[before]) * chance[after], discount,
                      mix(keys[before] + U64(number)) ^ keys[after])
        out.add("seated", part, part, codes, customers, all_tables + tables.astype(np.int64) * settled)
        opened, guests = (np.bincount(end, tables, len(words)).astype(np.int64) for end in (before, after))
        for to, at in places.items():
            out.add("tables", to, part, opened[at], guests[at])
        return out.table()
    return add


def _next_state(state: pa.Table, tables: pa.Table) -> pa.Table:
    """Add the tables of a sweep to a part of the vocabulary."""
    (part, _, data), = _read(state)
    _, _, opened_once, guests_once, asked, asking = data[:6]
    opened, guests, out = opened_once.copy(), guests_once.copy(), _Outbox()
    for _, source, found in _read(tables):
        word = asked[slice(*np.searchsorted(asking, [source, source + 1]))]
        opened[word] += found[0]
        guests[word] += found[1]
    out.add("state", part, part, *data, guests, opened, words=state["words"][0].values)
    return out.table()


def _letter_tables(sweep: Sweep):
    """Tables of a part of the vocabulary by letter and the two letters before it; -1 has all tables, -2 their customers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.int64), np.zeros(0)
        for _, words, (*_, guests, _) in _states(batches):
            words, guests = words.filter(pa.array(guests > 0)), guests[guests > 0]
            tables = sweep.seats(words, guests, sweep.new_word(words))
            letters, bounds = _spelled(words)
            at = np.arange(bounds[-1])
            at = at[(at - np.repeat(bounds[:-1], np.diff(bounds))) >= 2]
            wide = letters.astype(np.int64)
            found = wide[at - 2] << 16 | wide[at - 1] << 8 | wide[at]
            found = np.r_[codes, found, -1, -2]
            weight = np.r_[counts, np.repeat(tables, np.diff(bounds) - 2), tables.sum(), guests.sum()]
            codes, index = np.unique(found, return_inverse=True)
            counts = np.bincount(index, weight)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["code", "tables"])
    return count


def _tell_words(sweeps: list[Sweep]):
    """Tell each block what the corpus knows of its words after the last sweeps."""
    def tell(state: pa.Table, numbers: pa.Table) -> pa.Table:
        (part, _, data), = _read(state)
        words, last, out = state["words"][0].values, data[-2 * len(sweeps):], _Outbox()
        # Without the last 24 of 52 bits, which change no score noticeably but can't be compressed.
        chances = [(sweep.chances(words, guests).view(np.int64) & -1 << 24).view(float) for sweep, guests in zip(sweeps, last[::2])]
        for _, block, (place, word) in _read(numbers):
            out.add("words", block, part, place, *(x[word] for x in (*data[:2], *chances, *last[1::2])))
        return out.table()
    return tell


def _tell_pairs(seated: pa.Table, wanted: pa.Table) -> pa.Table:
    """Tell each block the customers and tables of its pairs that others have too."""
    (part, _, (_, customers, tables)), = _read(seated)
    # The last place is for pairs that a single document has.
    customers, tables, out = np.r_[customers, 1], np.r_[tables, SWEEPS - BURN_IN], _Outbox()
    for _, block, (place, pair) in _read(wanted):
        out.add("pairs", block, part, place, customers[pair], tables[pair])
    return out.table()


def _earlier(group: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each item, the weight of those before it in its group."""
    order = np.argsort(group, kind="stable")
    group, weight = group[order], weight[order].astype(np.int64)
    before = np.cumsum(weight) - weight
    start = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    found = np.empty(len(group), np.int64)
    found[order] = before - np.repeat(before[start], np.diff(np.r_[start, len(group)]))
    return found


def _score(blocks: pa.Table, known: pa.Table) -> pa.Table:
    """Score the documents of a block, given what the corpus knows of its words and repeated pairs."""
    is_word = pa.compute.equal(known["kind"], "words")
    found = [data for *_, data in _read(known.filter(is_word))]
    words = np.empty((len(found[0]) - 1, sum(len(place) for place, *_ in found)))
    for place, *facts in found:
        words[:, place] = facts
    count, customers, (chances, opened) = words[0], words[1], np.split(words[2:], 2)
    block = _block_pairs(blocks, len(count))

    discount, strength = CONTEXT
    again = np.where(block.documents > 0, 1 - discount, 0.0)
    for *_, (place, guests, tables) in _read(known.filter(pa.compute.invert(is_word))):
        again[place] = guests - discount * (tables / (SWEEPS - BURN_IN))
    fall_back = sum((strength + discount * o[block.before]) * c[block.word] for c, o in zip(chances, opened)) / len(chances)
    after_word = (again + fall_back) / (strength + customers[block.before])

    discount, strength = DOCUMENT
    tokens, text = block.tokens, block.text
    one = np.ones(len(tokens), np.int64)
    new = _earlier(text * len(again) + block.pair, one) == 0
    dish = text * len(count) + tokens
    chance = (_earlier(dish, one) - discount * _earlier(dish, new)
              + (strength + discount * _earlier(text, new)) * after_word[block.pair]) / (strength + _earlier(text, one))

    total = lambda x: np.add.reduceat(x, block.bounds[:-1])
    return pa.table({
        "doc_id": blocks["doc_ids"][0].values, "held_out": blocks["held_out"][0].values, "n_tokens": block.lengths,
        "n_known": total((count[tokens] > 0).astype(np.int64)), "log_counts": total(np.log10(count[tokens] + 1.0)),
        "score": total(np.log10(chance))})


def score_texts(documents: DataFrame, held_out: F.Column) -> DataFrame:
    """Learn from all documents that aren't ``held_out`` and score every one.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the
    words between white space, with A-Z lower-cased, and one end. ``score`` is the model's log10
    probability of the text; ``base_score`` is that of single words by their smoothed frequency.
    Null and blank texts are just an end. Repeated rows count and are scored as often as they occur.
    A null ``held_out`` is false.

    Documents are kept as blocks of word numbers. Words and pairs of words are dealt by their hashes to
    parts of even size, however common they are. Blocks and parts tell each other about the distinct ones in
    packed arrays. A pair that a single document has always takes one table, so sweeps only go over the others.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = stored(texts.mapInArrow(_count_blocks, _BLOCK), "token-blocks")
    tokens = blocks.select("block", "doc_ids", "held_out", "lengths", "tokens")
    parts = LEAST_PARTS + blocks.count() // BLOCKS_PER_PART

    def meet(left: DataFrame, right: DataFrame, work) -> DataFrame:
        return left.groupBy("to").cogroup(right.groupBy("to")).applyInArrow(work, _MESSAGE)

    def of_kind(messages: DataFrame, kind: str) -> DataFrame:
        return messages.where(F.col("kind") == kind)

    words = stored(blocks.select("block", "words", "counts").mapInArrow(_send_words(parts), _MESSAGE)
                   .groupBy("to").applyInArrow(_number_words, _MESSAGE), "vocabulary", "kind")
    numbers = of_kind(words, "numbers")
    pairs = stored(tokens.groupBy("block").cogroup(numbers.groupBy("source")).applyInArrow(_send_pairs(parts), _MESSAGE)
                   .groupBy("to").applyInArrow(_count_pairs(parts), _MESSAGE), "word-pairs", "kind")
    state = stored(meet(of_kind(words, "vocabulary"), of_kind(pairs, "counts"), _first_state), "word-tables")
    distinct, total, guests = (x or 0 for x in state.mapInArrow(_sizes, "known long, total long, guests double")
                               .agg(F.sum("known"), F.sum("total"), F.sum("guests")).first())

    sweeps, seated, swept = [Sweep(0, float(guests), float(distinct), None)], of_kind(pairs, "seated"), None
    for number in range(1, SWEEPS + 1):
        sweep, before = sweeps[-1], [state, swept]
        swept = stored(meet(seated, state.mapInArrow(_send_chances(sweep, parts), _MESSAGE),
                            _seat_pairs(number, number > BURN_IN, parts)), "seated-pairs", "kind")
        seated = of_kind(swept, "seated")
        state = stored(meet(state, of_kind(swept, "tables"), _next_state), "word-tables")
        for table in (t for t in before if t is not None):
            discard(table)
        # At most 256 ** 3 rows, whatever the corpus: one for each run of three bytes.
        found = (state.mapInArrow(_letter_tables(sweep), "code long, tables double")
                 .groupBy("code").agg(F.sum("tables").alias("tables")).toArrow().sort_by("code"))
        codes, tables = found["code"].to_numpy(), found["tables"].to_numpy()
        letters = codes >= 0
        sweeps.append(Sweep(number, float(tables[codes == -2].sum()), float(tables[codes == -1].sum()),
                            Spelling(codes[letters], tables[letters], number)))

    # One after the other, so that what a step no longer needs makes room for the next.
    known = stored(meet(state, numbers, _tell_words(sweeps[BURN_IN + 1:])), "known-words")
    discard(state)
    discard(words)
    known = known.union(stored(meet(seated, of_kind(pairs, "wanted"), _tell_pairs), "known-pairs"))
    discard(swept)
    discard(pairs)
    scored = (tokens.groupBy("block").cogroup(known.groupBy("to"))
              .applyInArrow(_score, "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("log_counts") - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1))))
                         .alias("base_score"), "score")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the ``documents`` table; a seventh of it, by the ids' checksums, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(spark.read.parquet(table_path(data_dir, "documents")), held_out)
