"""Language model scores from a hierarchical Pitman-Yor model of words after words, words, and their letters.

The words that follow a word are customers of that word's restaurant, whose tables each serve one word. The parent of
all these restaurants is that of the words themselves, and each table sends one customer to it. A new table's word there
is drawn from a letter model, itself a hierarchy: the restaurant of the last letters seen shares its parent, that of one
letter less, with all contexts that end alike. So a word that often follows another is scored by that, others by
how many words they follow, and rare ones by their spelling too. All words that no training text has are one outcome, the
unknown word, whose probability is that of spelling none of the known ones.

The seating is sampled by Gibbs sweeps over all levels. In a sweep the customers of every dish sit down anew, given how
many tables the restaurant had after the sweep before and how likely its parent serves the dish. The predictive
probabilities of the sweeps after the first are averaged.

Words and pairs of words are counted, seated and looked up in tables that grow with the corpus. Pairs that occur once in
all texts have one customer at one table, whatever is sampled, so they are only counted. What is sent to every task has a
bound: the ``COMMON_WORDS`` and ``COMMON_PAIRS`` most frequent words and pairs, a bitmap of the pairs that occur several times,
and the letter model, whose contexts are hashed into ``CONTEXTS`` restaurants per length.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from taxilake.llm.arrow import map_batches, text_bytes
from taxilake.llm.repeats import _has, _repeated_bits
from taxilake.session import discard, materialize

#: Letters of context, and restaurants per length of context.
ORDER = 4
CONTEXT_BITS = 16
CONTEXTS = 1 << CONTEXT_BITS
#: Words and pairs of words that every task keeps in memory; the others are looked up by joins.
COMMON_WORDS = 1_000_000
COMMON_PAIRS = 2_000_000
SWEEPS = 4
STRENGTH = 1.0
#: Discount of the letter restaurants; those of words and pairs follow from how many have one customer and two.
DISCOUNT = 0.75
#: How often a new table serves the end of a text instead of a word.
END_SHARE = 1 / 256
#: The end of a text is counted as a word of its own, spelled by no text.
END = b"\n"
SYMBOLS = 256  # bytes; words hold no white space, so the space stands for a word's end
WORD_END = 32


def _uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """Repeatable random numbers in (0, 1) from 64-bit keys."""
    x = keys.astype(np.uint64) + np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54


def seat(customers: np.ndarray, new_table: np.ndarray, keys: np.ndarray, salt: int, discount: float = DISCOUNT) -> np.ndarray:
    """Sample how many tables the customers of each dish occupy.

    ``new_table`` is the weight of opening a table: strength plus discounted tables, times the parent's
    probability of the dish. The first customer opens one. Later ones sit down in groups of an eighth of
    those seated, within which the odds hardly change; groups of one are exact.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    seated = tables.copy()
    active = np.flatnonzero(customers > 1)
    step = 0
    while len(active):
        size = np.minimum(np.maximum(seated[active] // 8, 1), customers[active] - seated[active])
        opening = new_table[active] / (new_table[active] + seated[active] - discount * tables[active])
        draw = _uniform(keys[active], salt * 1009 + step)
        # The number of successes: a single draw, or the normal limit for a group.
        single = (draw < opening).astype(np.float64)
        bell = np.sqrt(size * opening * (1 - opening)) * np.log(draw / (1 - draw)) * 0.5513  # logistic, of unit variance
        tables[active] += np.where(size == 1, single, np.clip(np.round(size * opening + bell), 0, size))
        seated[active] += size
        active = active[seated[active] < customers[active]]
        step += 1
    return tables


def _contexts(history: np.ndarray, length: int) -> np.ndarray:
    """Restaurant of the last ``length`` letters, which ``history`` packs with the latest lowest."""
    last = history & np.uint64((1 << (8 * length)) - 1)
    if length < 2:
        return last.astype(np.int64)
    return ((last * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CONTEXT_BITS)).astype(np.int64)


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters of the words with their ends: symbol, packed letters before it, and index of the word."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    history = np.zeros(len(data), np.uint64)
    for back in range(1, ORDER + 1):
        before = np.concatenate((np.full(min(back, len(data)), WORD_END, np.uint64), data[:-back]))[: len(data)]
        history |= np.where(place >= back, before, np.uint64(WORD_END)) << np.uint64(8 * (back - 1))
    return data.astype(np.int64), history, np.repeat(np.arange(len(words)), lengths)


@dataclass
class LetterModel:
    """Averaged predictive probabilities. Per context length, ``keys`` are the sorted known pairs of
    restaurant and letter, ``own`` their discounted shares and ``rest`` each restaurant's weight of its parent.
    ``opening`` is what a new table weighs in each restaurant, before its letter's probability."""

    keys: list[np.ndarray]
    own: list[np.ndarray]
    rest: list[np.ndarray]
    opening: list[np.ndarray]

    def letters(self, symbols: np.ndarray, history: np.ndarray, levels: int = ORDER + 1) -> np.ndarray:
        """Probability of each letter after the letters before it, by the ``levels`` shortest contexts."""
        chance = np.full(len(symbols), 1 / SYMBOLS)
        for length, (keys, own, rest) in enumerate(list(zip(self.keys, self.own, self.rest))[:levels]):
            context = _contexts(history, length)
            key = context * SYMBOLS + symbols
            place = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
            share = np.where(keys[place] == key, own[place], 0.0) if len(keys) else 0.0
            chance = share + rest[context] * chance
        return chance

    def words(self, words: list[bytes]) -> np.ndarray:
        """Probability of each word's spelling, its end included."""
        if not words:
            return np.zeros(0)
        symbols, history, owner = spell(words)
        return np.exp(np.bincount(owner, np.log(self.letters(symbols, history)), len(words)))


def _seat_letters(counts: tuple[np.ndarray, np.ndarray, np.ndarray], before: LetterModel | None, sweep: int) -> LetterModel:
    """One sweep over all letter restaurants, from the longest contexts, whose tables are customers of the
    next shorter ones. ``counts`` has the sorted histories with their letters, and how often they occur."""
    histories, symbols, customers = counts
    keys, own, rest, opening = [], [], [], []
    for length in range(ORDER, -1, -1):
        context = _contexts(histories, length)
        key, first, group = np.unique(context * SYMBOLS + symbols, return_index=True, return_inverse=True)
        dish_customers = np.bincount(group, customers, len(key))
        place = key // SYMBOLS
        size = CONTEXTS if length > 1 else SYMBOLS**length
        total = np.bincount(place, dish_customers, size)
        # Before the first sweep, each dish has one table.
        weight = before.opening[length] if before else STRENGTH + DISCOUNT * np.bincount(place, minlength=size)
        parent = (before or LetterModel([], [], [], [])).letters(symbols[first], histories[first], length)
        tables = seat(dish_customers, weight[place] * parent, key, 31 * sweep + length)
        occupied = np.bincount(place, tables, size)
        keys.append(key)
        own.append((dish_customers - DISCOUNT * tables) / (STRENGTH + total[place]))
        opening.append(STRENGTH + DISCOUNT * occupied)
        rest.append(opening[-1] / (STRENGTH + total))
        histories, symbols, customers = histories[first], symbols[first], tables
    return LetterModel(keys[::-1], own[::-1], rest[::-1], opening[::-1])


def _average(models: list[LetterModel]) -> LetterModel:
    """The mean of models over the same counts; it is a distribution again, as each level's shares are."""
    if len(models) == 1:
        return models[0]
    mean = lambda parts: [np.mean(x, axis=0) for x in zip(*parts)]
    return LetterModel(models[0].keys, mean([m.own for m in models]), mean([m.rest for m in models]), models[-1].opening)


@dataclass
class Tokens:
    """The words of some texts, each text followed by an end. ``hashes`` and ``spelled`` are those of the distinct words;
    ``word`` and ``before`` tell for every token which it is and which it follows, ``text`` where it stands."""

    spelled: list[bytes]
    hashes: np.ndarray
    word: np.ndarray
    before: np.ndarray
    text: np.ndarray

    def pairs(self) -> np.ndarray:
        return pair_keys(self.hashes[self.before], self.hashes[self.word])


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each pair of word hashes."""
    key = (before ^ (before >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word
    return (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def read_tokens(texts: list[bytes]) -> Tokens:
    distinct: defaultdict[bytes, int] = defaultdict()
    distinct.default_factory = distinct.__len__  # numbers the words as they come
    end = distinct[END]
    uses = []
    for text in texts:
        words = text.lower().split()
        words.append(END)
        uses.append(np.fromiter(map(distinct.__getitem__, words), np.int64, len(words)))
    word, spelled = np.concatenate(uses), list(distinct)
    hashes = np.fromiter((xxh64_intdigest(w, 42) for w in spelled), np.uint64, len(spelled))  # as Spark's xxhash64
    # The first word of a text follows an end.
    return Tokens(spelled, hashes, word, np.concatenate(([end], word[:-1])), np.repeat(np.arange(len(texts)), list(map(len, uses))))


def _texts(docs: DataFrame, training: Column, text_col: str, *columns: Column) -> DataFrame:
    return docs.select(*columns, F.coalesce(text_bytes(text_col), F.lit(b"")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))


def repeated_pairs(rows: DataFrame) -> np.ndarray:
    """A bitmap of the pairs of words that occur several times in all texts."""

    def run(batch: pa.RecordBatch) -> dict:
        keys, counts = np.unique(read_tokens(batch.column("text").to_pylist()).pairs(), return_counts=True)
        return {"key": pa.array(np.concatenate((keys, keys[counts > 1])).view(np.int64))}

    return _repeated_bits(map_batches(rows.select("text"), run, "key long"))


def count_words(rows: DataFrame, repeated: np.ndarray) -> DataFrame:
    """Every lower-case ``word`` of all texts with its ``count`` in the training texts, ends included, and in how many pairs
    that occur once it stands first (``opened``) and second (``served``). Further rows, without a word, ``count`` the
    ``repeated`` pairs of the training texts, given by the hashes of their words, ``context`` and ``dish``."""
    shared = rows.sparkSession.sparkContext.broadcast(repeated)

    def run(batch: pa.RecordBatch) -> dict:
        tokens = read_tokens(batch.column("text").to_pylist())
        used = batch.column("training").to_numpy(zero_copy_only=False)[tokens.text]
        word, before, size = tokens.word[used], tokens.before[used], len(tokens.spelled)
        several = _has(shared.value, tokens.pairs()[used])
        pair, count = np.unique(before[several] * size + word[several], return_counts=True)
        tally = lambda numbers: np.concatenate((np.bincount(numbers, minlength=size), np.zeros(len(pair), np.int64)))
        hashes, none = tokens.hashes.view(np.int64), np.zeros(size, np.int64)
        key = lambda numbers: pa.array(np.concatenate((none, hashes[numbers])), mask=np.arange(size + len(pair)) < size)
        counts = tally(word)
        counts[size:] = count
        return {
            "word": pa.array(tokens.spelled + [None] * len(pair), pa.binary()), "context": key(pair // size), "dish": key(pair % size),
            "count": pa.array(counts), "opened": pa.array(tally(before[~several])), "served": pa.array(tally(word[~several])),
        }

    counted = map_batches(rows, run, "word binary, context long, dish long, count long, opened long, served long")
    found = materialize(counted.groupBy("word", "context", "dish").agg(*(F.sum(c).alias(c) for c in ("count", "opened", "served"))), "words")
    shared.destroy()
    return found


def _letter_counts(words: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the letters of one word per table by restaurant of the longest context."""

    def run(batch: pa.RecordBatch) -> dict:
        symbols, history, owner = spell(batch.column("word").to_pylist())
        key, group = np.unique(history << np.uint64(8) | symbols.astype(np.uint64), return_inverse=True)
        return {"key": pa.array(key.view(np.int64)), "tables": pa.array(np.bincount(group, batch.column("tables").to_numpy()[owner], len(key)))}

    letters_of = map_batches(words.where("word != X'0A'").select("word", "tables"), run, "key long, tables double")
    # Hashed into a bounded number of restaurants before anything reaches the driver.
    low = F.col("key").bitwiseAND(F.lit(255))
    context = F.pmod(F.xxhash64(F.shiftrightunsigned("key", 8)), F.lit(4 * CONTEXTS))
    summed = letters_of.groupBy(context.alias("context"), low.alias("symbol")).agg(F.sum("tables").alias("tables"), F.min("key").alias("key"))
    # Written first, as what is shuffled for a result that is fetched directly stays on disk.
    written = materialize(summed.select("key", "tables"), "letters")
    found = written.toArrow()
    discard(written)
    keys = found.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order] >> np.uint64(8), (keys[order] & np.uint64(255)).astype(np.int64), found.column("tables").to_numpy()[order]


def _customers(words: DataFrame, pairs: DataFrame, opened: str = "tables") -> DataFrame:
    """The words with the tables of their own restaurants, ``opened``, and those that serve them elsewhere, their ``customers``."""
    sides = F.array(
        F.struct(F.col("context").alias("key"), F.col(opened).alias("more_opened"), F.lit(0.0).alias("more_served")),
        F.struct(F.col("dish").alias("key"), F.lit(0.0).alias("more_opened"), F.col("tables").alias("more_served")),
    )
    sums = pairs.select(F.inline(sides)).groupBy("key").agg(F.sum("more_opened").alias("more_opened"), F.sum("more_served").alias("more_served"))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0.0))
    return words.join(sums.hint("shuffle_hash"), "key", "left").select("word", "key", "count", plus("opened", "more_opened").alias("opened"), plus("served", "more_served").alias("customers"))


def _seat_words(words: DataFrame, letters: LetterModel | None, weight: float, discount: float, salts: list[int]) -> DataFrame:
    """Seat the customers of every word: adds the probability that a new table serves it, ``spelled``, and its ``tables``."""

    def run(batch: pa.RecordBatch) -> dict:
        words = batch.column("word").to_pylist()
        spelled = letters.words(words) * (1 - END_SHARE) if letters else np.full(len(words), 1e-9)
        spelled[[i for i, word in enumerate(words) if word == END]] = END_SHARE
        customers, keys = batch.column("customers").to_numpy(), batch.column("key").to_numpy().view(np.uint64)
        tables = np.mean([seat(customers, weight * spelled, keys, salt, discount) for salt in salts], axis=0)
        return {c: batch.column(c) for c in batch.schema.names} | {"spelled": pa.array(spelled), "tables": pa.array(tables)}

    schema = "word binary, key long, count long, opened double, customers double, spelled double, tables double"
    return materialize(map_batches(words, run, schema), "seated-words")


def _seat_pairs(pairs: DataFrame, words: DataFrame, discount: float, sweep: int) -> DataFrame:
    """Seat every word anew in the restaurants of the words before it. ``total`` sums the tables of the sweeps after the first."""

    def run(batch: pa.RecordBatch) -> dict:
        context, dish = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "dish"))
        customers = batch.column("count").to_numpy().astype(np.float64)
        tables = seat(customers, batch.column("weight").to_numpy(), pair_keys(context, dish), 500 + sweep, discount)
        total = batch.column("total").to_numpy() + (tables if sweep else 0.0)
        return {c: batch.column(c) for c in ("context", "dish", "count")} | {"tables": pa.array(tables), "total": pa.array(total)}

    chances, openings = words.select(F.col("key").alias("dish"), "chance"), words.select(F.col("key").alias("context"), "opened")
    weight = (STRENGTH + discount * F.col("opened")) * F.col("chance")
    rows = pairs.join(chances.hint("shuffle_hash"), "dish").join(openings.hint("shuffle_hash"), "context").select("context", "dish", "count", "total", weight.alias("weight"))
    return materialize(map_batches(rows, run, "context long, dish long, count long, tables double, total double"), "seated-pairs")


def _discount(once: int, twice: int) -> float:
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)


@dataclass(frozen=True)
class WordModel:
    """``vocabulary`` has each word's ``key`` (hash), ``count``, ``log_chance`` (base 10) whatever comes before it, and the weight
    ``opening`` that its own restaurant gives to that of all words. ``pairs`` has the discounted customers, ``own``, of pairs
    that occur several times, whose bitmap is ``repeated``; ``discount`` is that of pairs. ``training`` tells the texts
    learned from; ``tokens`` and ``kinds`` count their words, repeated and distinct."""

    vocabulary: DataFrame
    pairs: DataFrame
    repeated: np.ndarray
    discount: float
    training: Column
    tokens: int
    kinds: int


def fit_words(docs: DataFrame, training: Column, text_col: str = "text") -> WordModel:
    """Learn from all texts for which ``training`` is true. Words of the other texts are in the vocabulary
    with count 0 and the probability of an unknown word."""
    rows = _texts(docs, training, text_col)
    repeated = repeated_pairs(rows)
    counted = count_words(rows, repeated)
    words = counted.where("word is not null").select("word", F.xxhash64("word").alias("key"), "count", "opened", "served")
    pairs = counted.where("word is null").select("context", "dish", "count", F.lit(1.0).alias("tables"), F.lit(0.0).alias("total"))
    zero = lambda column: F.coalesce(F.sum(column), F.lit(0))
    totals = words.agg(zero("count").alias("tokens"), F.count_if(F.col("count") > 0).alias("kinds"), zero("opened").alias("single")).first()
    few = pairs.agg(F.count_if(F.col("count") == 1).alias("once"), F.count_if(F.col("count") == 2).alias("twice")).first()
    pair_discount = _discount(totals["single"] + few["once"], few["twice"])
    known = words.where("count > 0")
    # Before the first sweep, each dish has one table.
    served = first = materialize(_customers(known, pairs), "served-words")
    few = served.agg(F.count_if(F.col("customers") == 1).alias("once"), F.count_if(F.col("customers") == 2).alias("twice")).first()
    discount = _discount(few["once"], few["twice"])
    weight = STRENGTH + discount * totals["kinds"]

    def chance(seated: DataFrame) -> tuple[Column, float, float]:
        """Probability of each word, the weight of a new table, and that of all customers."""
        sums = seated.agg(*(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("customers", "tables"))).first()
        opening, everyone = STRENGTH + discount * sums["tables"], STRENGTH + sums["customers"]
        return (F.col("customers") - discount * F.col("tables") + opening * F.col("spelled")) / everyone, opening, everyone

    letters, models = None, []
    for sweep in range(SWEEPS if totals["kinds"] > 1 else 0):  # the end is a kind as well
        seated = _seat_words(served, letters, weight, discount, [sweep])
        share, weight, _ = chance(seated)
        letters = _seat_letters(_letter_counts(seated), letters, sweep)
        models.append(letters)
        before, pairs = pairs, _seat_pairs(pairs, seated.withColumn("chance", share), pair_discount, sweep)
        served = _customers(known, pairs)
        for table in (seated, before if sweep else first):
            discard(table)
    letters = _average(models[1:]) if models else LetterModel([], [], [], [])
    pairs = pairs.withColumn("mean", F.col("total") / (SWEEPS - 1) if models else F.col("tables"))
    seated = _seat_words(_customers(known, pairs, "mean"), letters, weight, discount, list(range(100, 100 + SWEEPS)))
    share, opening, everyone = chance(seated)
    spelled = seated.agg(F.coalesce(F.sum("spelled"), F.lit(0.0))).first()[0]
    # No training text: the end is not among the known words.
    missing = 0.0 if totals["tokens"] else END_SHARE
    rare = F.when(F.col("word") == END, END_SHARE).otherwise(max(1 - missing - spelled, 1e-9)) * opening / everyone
    unknown = words.where("count = 0").select("word", "key", "count", F.log10(rare).alias("log_chance"), F.lit(STRENGTH).alias("opening"))
    vocabulary = seated.select("word", "key", "count", F.log10(share).alias("log_chance"), (STRENGTH + pair_discount * F.col("opened")).alias("opening")).union(unknown)
    own = pairs.select("context", "dish", "count", (F.col("count") - pair_discount * F.col("mean")).alias("own"))
    vocabulary = materialize(vocabulary, "vocabulary")
    for table in (seated, counted) if models else ():  # without a sweep, the pairs are still read from what was counted
        discard(table)
    return WordModel(vocabulary, own, repeated, pair_discount, training, totals["tokens"], totals["kinds"])


def _most_frequent(table: DataFrame, most: int) -> pa.Table:
    """The rows with the highest ``count``, up to ``most``; of equal counts all or none."""
    sizes = sorted(((r["count"], r["rows"]) for r in table.groupBy("count").agg(F.count("*").alias("rows")).collect()), reverse=True)
    rows, least = 0, None
    for count, size in sizes:
        rows += size
        if rows > most:
            break
        least = count
    return table.where(F.col("count") >= least if least is not None else F.lit(False)).toArrow()


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in the sorted ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def score_texts(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, of those that :func:`fit_words` was given.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those that occur in
    training texts), ``base_score`` (by add-one counts), ``score`` (by the model) and ``perplexity``. NULL counts
    as an empty text, which has its end only.
    """
    column = lambda table, name: table.column(name).to_numpy()
    common = _most_frequent(model.vocabulary.select("key", "count", "log_chance", "opening"), COMMON_WORDS)
    order = np.argsort(column(common, "key").view(np.uint64))
    frequent = _most_frequent(model.pairs, COMMON_PAIRS)
    keys = pair_keys(column(frequent, "context").view(np.uint64), column(frequent, "dish").view(np.uint64))
    ranked = np.argsort(keys)
    base, single = float(model.tokens + model.kinds + 1), 1 - model.discount
    table = docs.sparkSession.sparkContext.broadcast((
        column(common, "key").view(np.uint64)[order], column(common, "count")[order], 10 ** column(common, "log_chance")[order], column(common, "opening")[order],
        keys[ranked], column(frequent, "own")[ranked], model.repeated,
    ))
    rows = _texts(docs, model.training, text_col, F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"))

    def run(batch: pa.RecordBatch) -> dict:
        words, counts, chances, openings, pairs, owns, repeated = table.value
        tokens = read_tokens(batch.column("text").to_pylist())
        size, pair = batch.num_rows, tokens.pairs()
        at, common = _find(words, tokens.hashes)
        pick = lambda values: np.where(common, values[at], 0) if len(values) else np.zeros(len(at))
        count, chance, opening = pick(counts), pick(chances), pick(openings)
        place, frequent = _find(pairs, pair)
        # A pair that occurs once in all texts is known if this is a training text.
        once = ~_has(repeated, pair)
        own = np.where(once & batch.column("training").to_numpy(zero_copy_only=False)[tokens.text], single, 0.0)
        own[frequent] = owns[place[frequent]]
        both = common[tokens.word] & common[tokens.before]
        parent, everyone = opening[tokens.before] * chance[tokens.word], STRENGTH + count[tokens.before]
        ready, counted = both & (frequent | once), common[tokens.word]
        score = np.log10(np.where(ready, (own + parent) / everyone, 1.0))
        basic = np.where(common, np.log10((count + 1) / base), 0.0)[tokens.word]
        total = lambda values: np.bincount(tokens.text, values, size)
        left = np.flatnonzero(~ready)
        offsets = pa.array(np.concatenate(([0], np.cumsum(np.bincount(tokens.text[left], minlength=size)))).astype(np.int32))
        hashed = lambda numbers: pa.array(tokens.hashes[numbers[left]].view(np.int64))
        local = lambda values: pa.array(values[left], mask=~both[left])
        rest = [hashed(tokens.before), hashed(tokens.word), pa.array(own[left]), local(parent), local(everyone), pa.array(counted[left])]
        return {
            "row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.bincount(tokens.text, minlength=size)),
            "n_known": pa.array(total(count[tokens.word] > 0).astype(np.int64)), "base_score": pa.array(total(basic)), "score": pa.array(total(score)),
            "rest": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(rest, ["context", "dish", "own", "parent", "everyone", "counted"])),
        }

    kind = rows.schema["doc_id"].dataType.simpleString()
    sums = "n_tokens long, n_known long, base_score double, score double"
    rest = "rest array<struct<context:bigint,dish:bigint,own:double,parent:double,everyone:double,counted:boolean>>"
    partial = materialize(map_batches(rows, run, f"row long, doc_id {kind}, {sums}, {rest}"), "scores")
    found = partial.select("row", F.inline("rest"))
    dishes = model.vocabulary.select(F.col("key").alias("dish"), F.col("count").alias("seen"), F.pow(F.lit(10.0), "log_chance").alias("chance"))
    contexts = model.vocabulary.select(F.col("key").alias("context"), "opening", (STRENGTH + F.col("count")).alias("everyone"))
    rare = found.where("parent is null").drop("parent", "everyone").join(dishes.hint("shuffle_hash"), "dish").join(contexts.hint("shuffle_hash"), "context")
    rare = rare.select("row", "context", "dish", "own", (F.col("opening") * F.col("chance")).alias("parent"), "everyone", F.when(~F.col("counted"), F.col("seen")).alias("seen"))
    whole = found.where("parent is not null").drop("counted").withColumn("seen", F.lit(None).cast("long")).unionByName(rare)
    shares = whole.join(model.pairs.select("context", "dish", F.col("own").alias("several")).hint("shuffle_hash"), ["context", "dish"], "left")
    added = materialize(shares.groupBy("row").agg(
        F.count_if(F.col("seen") > 0).alias("more_known"), F.sum(F.log10((F.col("seen") + 1) / base)).alias("more_base"),
        F.sum(F.log10((F.coalesce("several", "own") + F.col("parent")) / F.col("everyone"))).alias("more_score"),
    ), "rare-scores")
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return partial.drop("rest").join(added, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known").alias("n_known"), plus("base_score", "more_base").alias("base_score"),
        plus("score", "more_score").alias("score"), F.pow(F.lit(10.0), -plus("score", "more_score") / F.col("n_tokens")).alias("perplexity"),
    )
