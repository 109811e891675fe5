"""Personal data in texts: known kinds by their form, others by the words before them.

Mail and IP addresses, card and phone numbers have a form of their own. What
people write in front of them ("call", "mail:") also stands in front of numbers
and names that have no such form. So the found ones serve as seeds: the words
before them become patterns, a pattern is worth the share of its occurrences
that lead to private data, and an instance is as certain as the patterns that
lead to it. Both scores are worked out in turns (Riloff and Jones, "Learning
Dictionaries for Information Extraction by Multi-Level Bootstrapping", 1999), and
patterns that reach ``CONFIDENT`` mark whatever identifier follows them.

Everything is built-in DataFrame functions. Texts are read once for the
mentions and once for how common each pattern's word is; the graph itself holds
mentions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangecover.llm.columns import ascii_lower
from rangecover.operators.ranges import evaluate_once
from rangecover.sources.workspace import checkpoint_root

#: The forms of the known kinds, in the order in which they are listed. A match starts at the beginning of a
#: run of its characters, or where the last match ended, so that long runs are not tried again at every letter.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMS)

#: What may be an identifier of no known form: a run with a digit or @, and number groups that follow it.
OTHER = r"(?<![\p{L}0-9@._%+*#/-])[\p{L}._%+*#/-]*+[0-9@][\p{L}0-9@._%+*#/-]*+(?:\x20[0-9][0-9./-]*+(?![\p{L}@_%+*#]))*+"
LEAST_DIGITS = 5

#: The word before an instance, at the end of what precedes it.
BEFORE = r"([^\s:=]+[:=]*|[:=]+)[\s\"'(]*\z"

#: How far back that word may start.
REACH = 60

ROUNDS = 4

#: Different instances that a pattern needs, and the share of its occurrences that must lead to private data.
LEAST_INSTANCES = 3
CONFIDENT = 0.5


def running_totals(sizes: Column) -> Column:
    """For each item of an array, the sum up to and including it.

    Sums are taken in stretches of about the square root of the length, so an
    array of a million items takes no million steps for each.
    """

    def total(items: Column) -> Column:
        return F.aggregate(items, F.lit(0), lambda a, x: a + x)

    def within(bound: Column) -> Column:
        items, step = bound["items"], bound["step"]
        stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / step).cast("int")), lambda s: total(F.slice(items, s * step + 1, step)))
        before = F.transform(F.array(stretches), lambda all_: F.transform(all_, lambda x, s: total(F.slice(all_, F.lit(1), s))))[0]

        def upto(starts: Column) -> Column:
            at = lambda i: F.floor(i / step).cast("int")
            return F.transform(items, lambda x, i: F.get(starts, at(i)) + total(F.slice(items, at(i) * step + 1, i % step + 1)))

        return F.transform(F.array(before), upto)[0]

    bound = F.struct(sizes.alias("items"), F.ceil(F.sqrt(F.size(sizes))).cast("int").alias("step"))
    return F.when(F.size(sizes) > 0, F.transform(F.array(bound), within)[0]).otherwise(F.array().cast("array<int>"))


def _mentions(text: Column, matches: Column, form: str, kind: str | None) -> Column:
    """``kind, start, end, value, before`` of each match; positions in code points."""

    def placed(gaps: Column) -> Column:
        ends = running_totals(F.zip_with(gaps, matches, lambda g, m: F.length(g) + F.coalesce(F.length(m), F.lit(0))))

        def mention(ends: Column) -> Column:
            return F.transform(
                matches,
                lambda m, i: F.struct(
                    F.lit(kind).cast("string").alias("kind"),
                    (F.get(ends, i) - F.length(m)).alias("start"),
                    F.get(ends, i).alias("end"),
                    m.alias("value"),
                    F.substring(F.get(gaps, i), -REACH, REACH).alias("before"),
                ),
            )

        return F.transform(F.array(ends), mention)[0]

    return F.when(F.size(matches) > 0, F.transform(F.array(F.split(text, form, -1)), placed)[0])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last of up to 19 digits is the right check digit."""
    padded, total = F.lpad(digits, 20, "0"), F.lit(0)
    for i in range(1, 21):
        digit = F.substring(padded, i, 1).cast("int")
        total = total + (F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit) if i % 2 else digit)
    return total % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    """Whether a match of a form is what it looks like; candidates of no form need enough digits or an @."""
    digits = _digits(value)
    n = F.length(digits)
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) < 4) & F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(0)) < 256))
        .when(kind == "card", n.between(14, 19) & passes_luhn(digits))
        .when(kind == "phone", n.between(10, 15))
        .otherwise((n >= LEAST_DIGITS) | F.contains(value, F.lit("@")))
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """``doc_id, version, kind, start, end, value, before``: seeds, and candidates with a null kind.

    ``version`` tells texts of one id apart. Rows equal in id and text give one set of
    mentions. Candidates that share a character with a seed are left out.
    """
    text = F.coalesce("text", F.lit(""))
    forms = {**FORMS, "other": OTHER}
    rows = docs.select("doc_id", text.alias("text"), *[F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias(kind) for kind, form in forms.items()])
    rows = evaluate_once(rows, *forms).where(" or ".join(f"size({kind}) > 0" for kind in forms))
    spans = F.flatten(F.filter(F.array(*[_mentions(F.col("text"), F.col(k), form, k if k in FORMS else None) for k, form in forms.items()]), lambda a: a.isNotNull()))
    found = rows.select("doc_id", F.xxhash64("text").alias("version"), F.inline(spans)).where(_is_valid(F.col("kind"), F.col("value")))
    before = ascii_lower(F.regexp_extract("before", BEFORE, 1))
    found = found.withColumn("before", F.when(before != "", before)).distinct()

    seed = F.col("kind").isNotNull()
    order = Window.partitionBy("doc_id", "version").orderBy("start")
    reached = F.max(F.when(seed, F.col("end"))).over(order.rangeBetween(Window.unboundedPreceding, 0))
    upcoming = F.min(F.when(seed, F.col("start"))).over(order.rangeBetween(0, Window.unboundedFollowing))
    found = found.withColumns({"reached": reached, "upcoming": upcoming})
    free = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("upcoming", F.col("end")) >= F.col("end"))
    return found.where(seed | free).drop("reached", "upcoming")


def word_counts(docs: DataFrame) -> DataFrame:
    """``before, total``: how often each word stands in the texts, written as in patterns."""
    words = docs.select(F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(r"[^\s:=]+[:=]*|[:=]+"), F.lit(0))).alias("word"))
    return words.groupBy(F.regexp_replace("word", "^[\"'(]+", "").alias("before")).agg(F.count("*").alias("total"))


def scored_patterns(mentions: DataFrame, totals: DataFrame) -> DataFrame:
    """``before, kind, confidence`` of patterns, after ``ROUNDS`` turns over the graph.

    A seed is certain. Any other instance starts at nothing and takes the
    confidence that not all patterns leading to it are wrong; patterns then count
    their instances anew, so that one found by mail addresses may lead to others.
    """
    edges = mentions.where("before is not null").groupBy("before", "value", "kind").agg(F.count("*").alias("n"))
    edges = edges.join(totals, "before").checkpoint()
    seeds = edges.where("kind is not null").withColumn("score", F.lit(1.0))
    others = edges.where("kind is null").drop("kind")
    known = seeds
    for turn in range(ROUNDS):
        patterns = known.groupBy("before", "kind").agg(
            (F.sum(F.col("n") * F.col("score")) / F.greatest(F.max("total"), F.sum("n"))).alias("confidence"), F.sum("score").alias("support")
        )
        patterns = patterns.where(F.col("support") >= LEAST_INSTANCES).drop("support").checkpoint()
        if turn < ROUNDS - 1:
            doubt = F.sum(F.log(1 - F.least("confidence", F.lit(0.999))))
            instances = others.join(patterns, "before").groupBy("value", "kind").agg((1 - F.exp(doubt)).alias("score"))
            known = seeds.unionByName(others.join(instances, "value").select(seeds.columns))
    return patterns


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every row of ``docs``.

    Counts and hash are those of the known forms; ``spans`` also has what patterns
    found, as ``kind:start:end`` of the kind that the pattern leads to. Spans stand in
    the order of their start, then kind. Null and empty texts have none.
    Repeated rows come out once each, with the same result.
    """
    checkpoint_root(docs.sparkSession)
    mentions = find_mentions(docs.select("doc_id", "text")).checkpoint()
    patterns = scored_patterns(mentions, word_counts(docs.select("text"))).where(F.col("confidence") >= CONFIDENT)
    best = patterns.groupBy("before").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("found"))
    marked = mentions.join(best, "before", "left").where("kind is not null or found is not null")

    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.coalesce("kind", "found"))
    span = F.struct("start", rank.alias("rank"), "end", F.col("kind").isNotNull().alias("seed"))
    per_text = marked.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(span)).alias("all"))

    def written(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"].cast("int")), s["start"], s["end"])), ",")

    per_text = per_text.withColumn("base", F.filter("all", lambda s: s["seed"]))
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [F.size(F.array_remove(ranks, r)).alias(kind) for r, kind in enumerate(KINDS, 1)]
    counts = [(F.size("base") - others).cast("long").alias(f"n_{kind}") for others, kind in zip(counts, KINDS, strict=True)]
    per_text = per_text.select(F.col("doc_id").alias("of"), F.col("version").alias("of_version"), *counts, written(F.col("base")).alias("base"), written(F.col("all")).alias("spans"))
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"))
    rows = rows.join(per_text, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    return rows.select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS], F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans")
    )
