"""Spelling variants: rare words that are one edit away from a much more frequent one.

Comparing all words is out of the question, and so is writing out every string
one edit away from a word over the whole alphabet. Letters are therefore hashed
to a few symbols first. Over so small an alphabet the neighbourhood of a word is
short enough to be written out in full and joined with the reduced vocabulary;
what meets there is then compared letter by letter.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangecover.llm.columns import ascii_lower
from rangecover.sources.workspace import checkpoint_root

#: Letters of words: A to Z, and the letters and signs from U+00C0 to U+00FF.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))

#: Shortest word, and fewest occurrences, that count.
LEAST_LETTERS = 7
LEAST_COUNT = 2
WORD = f"[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}+"

#: A form is at least so many times as frequent as its variant.
FACTOR = 10

#: Longer words have no neighbourhood written out; they are met by their halves.
LONG = 40


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` of all words of the texts that are long and frequent enough."""
    words = docs.select(F.explode(F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(WORD), F.lit(0))).alias("word"))
    return words.groupBy(ascii_lower(F.col("word")).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def alphabet(n_words: int) -> str:
    """As many symbols as keep reduced words from becoming common: words of eight tell the whole vocabulary apart."""
    return LETTERS[: max(3, min(26, int(n_words ** (1 / 8)) + 1))]


def reduced(word: Column, symbols: str) -> Column:
    """The word with every letter replaced by the symbol it hashes to."""
    return F.translate(word, LETTERS, "".join(symbols[crc32(c.encode()) % len(symbols)] for c in LETTERS))


def neighbourhood(word: Column, symbols: str) -> Column:
    """All reduced words that one edit leads to, for one end of each pair.

    Of two neighbours the longer one reaches the other by leaving out a letter,
    and the smaller of equally long ones by a greater symbol. So each pair is
    written out once. Edits that reduction hides leave the word itself.
    """
    places = F.sequence(F.lit(1), F.length(word))
    before, after = (lambda i: F.substring(word, F.lit(1), i - 1)), (lambda i: F.substring(word, i + 1, F.length(word)))
    # The symbols after a letter's own are what stands behind it in the alphabet.
    later = lambda i: F.split(F.call_function("substring_index", F.lit(symbols), F.substring(word, i, F.lit(1)), F.lit(-1)), "")
    greater = F.flatten(F.transform(places, lambda i: F.transform(F.filter(later(i), lambda s: s != ""), lambda s: F.concat(before(i), s, after(i)))))
    return F.concat(F.array(word), F.array_distinct(F.transform(places, lambda i: F.concat(before(i), after(i)))), greater)


def near_words(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: all pairs of different words that one edit tells apart, each once."""
    symbols = alphabet(words.count())
    short = words.where(F.length("word") <= LONG)
    # Neighbourhoods are by far the most rows, so they carry only a word and the hash of its neighbour.
    asked = short.select(F.col("word").alias("a"), F.explode(neighbourhood(reduced(F.col("word"), symbols), symbols)).alias("key")).select("a", F.xxhash64("key").alias("key"))
    met = asked.join(short.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.xxhash64(reduced(F.col("word"), symbols)).alias("key")), "key")
    met = met.where((F.levenshtein("a", "b", 1) == 1) & ((F.col("a") < F.col("b")) | (reduced(F.col("a"), symbols) != reduced(F.col("b"), symbols))))
    pairs = met.select("a", "b", "n_b").unionByName(_long_pairs(words))
    return pairs.join(words.select(F.col("word").alias("a"), F.col("n").alias("n_a")), "a")


def _long_pairs(words: DataFrame) -> DataFrame:
    """Long words that agree in their first or last half, as all do that one edit tells apart."""
    word = F.col("word")
    half = F.floor(F.length(word) / 2).cast("int")
    short_half = F.floor((F.length(word) - 1) / 2).cast("int")  # the half of a word that is a letter shorter
    halves = F.array_distinct(F.array(*[F.xxhash64(side, h, part) for h in (half, short_half) for side, part in ((F.lit(0), F.substring(word, F.lit(1), h)), (F.lit(1), F.substring(word, -h, h)))]))
    keyed = words.where(F.length("word") >= LONG).select("word", "n", F.explode(halves).alias("key"))
    other = keyed.select(F.col("word").alias("b"), F.col("n").alias("n_b"), "key")
    met = keyed.select(F.col("word").alias("a"), "key").join(other, "key")
    met = met.where((F.col("a") < F.col("b")) & (F.greatest(F.length("a"), F.length("b")) > LONG))
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "b", "n_b").distinct()


def spelling_groups(words: DataFrame) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every row of ``words`` (``word, n``).

    ``n_near`` counts the words one edit away. The form is the most frequent of
    them, ties to the smaller in code-point order, if it is at least ``FACTOR`` times as
    frequent; else null. The root is where forms lead in the end, and the word
    itself if it has none. Words must not repeat; no words give no rows.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    ends = F.array(*[F.struct(F.col(x).alias("word"), F.struct((-F.col(f"n_{y}")).alias("minus"), F.col(y).alias("word")).alias("near")) for x, y in ("ab", "ba")])
    near = near_words(words).select(F.inline(ends)).groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    is_form = -F.col("best.minus") >= FACTOR * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.minus")).alias("form_n")
    )
    formed = formed.checkpoint()

    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    steps = len(str(words.agg(F.max("n")).first()[0] or 0))  # every form is ten times as frequent, so chains are no longer
    for _ in range(steps.bit_length()):
        links = links.join(links.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return formed.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
