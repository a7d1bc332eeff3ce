"""Personal data in texts, with DataFrame functions only.

Fixed rules find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual forms.  Two generous generators then propose every longer group of
digits, across spaces and as single tokens, which catches forms the rules miss
(a phone number without its plus sign, a card number cut by dots).  Gradient-boosted
trees score the proposals by format and context.  They learn from the corpus
itself: what the rules confirm is rewritten into the forms that they miss, and these are the
positive examples; the negative ones are digits that cannot be such a number.  The
threshold is the lowest score that reaches the wanted precision on examples the
trees have not seen.  The trained trees
are turned into one SQL expression, so scoring stays in the scan.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.tables import shared_dir

KINDS = ("email", "ip", "card", "phone")
# The possessive quantifiers and look-behinds change no match; they keep the search linear in long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = (r"[0-9(][0-9 ().\-/]{6,30}[0-9]", r"(?<![^\s])[0-9(][0-9().\-/]{6,30}[0-9]")
CONTEXT = 24


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def located(text: Column, pattern: str) -> Column:
    """Matches of a pattern as ``array<struct<start, end, match>>``, in code points from 0, end exclusive."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(
        hits, F.slice(F.split(text, pattern, -1), 1, F.greatest(F.size(hits), F.lit(1))), lambda h, gap: F.struct(h.alias("h"), F.char_length(gap).alias("gap"))
    )
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.char_length(piece["h"])
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(F.struct(start.alias("start"), end.alias("end"), piece["h"].alias("match")))).alias("found"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda done: done["found"])
    return F.when(F.size(hits) > 0, found).otherwise(empty)


def valid(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern is one of that kind."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return luhn(digits(match))
    if kind == "phone":
        return F.length(digits(match)).between(9, 15)
    return F.lit(True)


def rule_spans(text: Column) -> Column:
    """Spans of all rules as ``array<struct<start, kind, end>>``, ordered."""

    def of_kind(k: int, kind: str) -> Column:
        hits = F.filter(located(text, PATTERNS[kind]), lambda m: valid(kind, m["match"]))
        return F.transform(hits, lambda m: F.struct(m["start"].alias("start"), F.lit(k).alias("kind"), m["end"].alias("end")))

    return F.sort_array(F.concat(*(of_kind(k, kind) for k, kind in enumerate(KINDS))))


def features(match: Column, before: Column, after: Column) -> dict[str, Column]:
    """Format and context of a proposed span."""

    def count(pattern: str, where: Column) -> Column:
        return F.regexp_count(where, F.lit(pattern))

    number = digits(match)
    return {
        "digits": F.length(number),
        "groups": count("[0-9]+", match),
        "brackets": count("[()]", match),
        "hyphens": count("-", match),
        "dots": count("[./]", match),
        "blanks": count(" ", match),
        "checked": luhn(number).cast("int"),
        "last_group": F.length(F.regexp_extract(match, "([0-9]+)$", 1)),
        "letter_before": F.rlike(before, F.lit(r"[A-Za-z\"_=]$")).cast("int"),
        "letter_after": F.rlike(after, F.lit(r"^[A-Za-z\"_=]")).cast("int"),
        "digits_near": count("[0-9]", F.concat(before, after)),
        "named": F.rlike(F.lower(before), F.lit(r"(tel|phone|fax|call|mobile|card|visa|account)\W*$")).cast("int"),
    }


def described(text: Column, start: Column, end: Column, match: Column) -> list[Column]:
    """The features of a match that stands, or could stand, at a place in the text."""
    before = F.substring(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
    after = F.substring(text, end + 1, F.lit(CONTEXT))
    return [value.cast("double").alias(name) for name, value in features(match, before, after).items()]


def proposals(text: Column, base: Column) -> Column:
    """Proposed spans with their features, and whether a rule has found them."""

    def describe(m: Column) -> Column:
        known = F.exists(base, lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"]))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), known.alias("known"), *described(text, m["start"], m["end"], m["match"]))

    return F.transform(F.array_distinct(F.concat(*(located(text, p) for p in PROPOSALS))), describe)


def rewritten(match: Column, kind: Column) -> Column:
    """A confirmed card or phone number in forms that the rules miss."""
    fours = [F.regexp_replace(digits(match), "([0-9]{4})(?=[0-9])", f"$1{mark}") for mark in "./"]
    plain = F.substring(match, 2, F.length(match))
    return F.when(kind == KINDS.index("card"), F.array(*fours)).otherwise(F.array(plain, F.translate(plain, " -", "//")))


def examples(text: Column, base: Column, proposed: Column) -> Column:
    """Labelled features: rewritten numbers against digits that are too few, too many or an unbroken id."""
    numbers = F.filter(base, lambda b: b["kind"] >= KINDS.index("card"))

    def positive(b: Column) -> Column:
        forms = rewritten(F.substring(text, b["start"] + 1, b["end"] - b["start"]), b["kind"])
        return F.transform(forms, lambda m: F.struct(F.lit(1.0).alias("label"), b["start"].alias("start"), *described(text, b["start"], b["end"], m)))

    names = list(features(F.lit(""), F.lit(""), F.lit("")))
    others = F.filter(proposed, lambda p: ~p["known"] & (~p["digits"].between(9, 19) | (p["groups"] == 1)))
    negatives = F.transform(others, lambda p: F.struct(F.lit(0.0).alias("label"), p["start"].alias("start"), *[p[n].alias(n) for n in names]))
    return F.concat(F.flatten(F.transform(numbers, positive)), negatives)


def tree_sql(node, names: list[str]) -> str:
    """A fitted tree as a SQL expression over fields of ``p``."""
    if node.subtreeDepth() == 0:
        return f"{node.prediction()!r}D"
    split = node.split()
    left, right = (tree_sql(child, names) for child in (node.leftChild(), node.rightChild()))
    return f"if(p.{names[split.featureIndex()]} <= {split.threshold()!r}D, {left}, {right})"


def score_sql(model: GBTClassificationModel, names: list[str]) -> str:
    trees = (f"{weight!r}D * {tree_sql(tree._call_java('rootNode'), names)}" for weight, tree in zip(model.treeWeights, model.trees))
    return " + ".join(trees)


def fit_scorer(labelled: DataFrame, names: list[str], precision: float) -> tuple[str, float] | None:
    """The trees as SQL, and the lowest score with the wanted precision on held-out examples.

    Every example counts: a quarter of them, chosen by hash, measures the precision, and the trees
    learn from all others.  Equal examples are one weighted row, so the rows to learn from grow with
    the forms of numbers and not with the corpus.  Both labels weigh the same in training.
    None if the corpus has hardly any examples of a label.
    """
    held_out = F.pmod(F.xxhash64(*names, "start", "doc_id"), F.lit(4)) == 0
    forms = labelled.groupBy("label", held_out.alias("held_out"), *names).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    seen = {(r["label"], r["held_out"]): r["n"] for r in forms.groupBy("label", "held_out").agg(F.sum("n").alias("n")).collect()}
    if min(seen.get((label, held), 0) for label in (0.0, 1.0) for held in (False, True)) < 5:
        return None
    share = F.when(F.col("label") == 1, F.lit(seen[0.0, False] / seen[1.0, False])).otherwise(F.lit(1.0))
    table = VectorAssembler(inputCols=names, outputCol="features").transform(forms.where(~F.col("held_out")).withColumn("weight", F.col("n") * share))
    model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=7, weightCol="weight").fit(table)
    score = score_sql(model, names)
    scored = forms.where("held_out").select("label", "n", F.expr(score.replace("p.", "")).alias("score"))
    by_score = scored.groupBy(F.floor(F.col("score") * 1000).alias("score")).agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
    right = total = 0.0
    threshold = None
    for row in by_score.orderBy(F.desc("score")).collect():  # one row for each thousandth of a score
        right += row["right"]
        total += row["n"]
        if right >= precision * total:
            threshold = row["score"] / 1000
    return None if threshold is None else (score, threshold)


def apart(spans: Column) -> Column:
    """Of overlapping spans, in order, the first and then the longest; a span gives way only to those that stay."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    none = F.filter(spans, lambda s: F.lit(False))
    return F.aggregate(
        ordered, none, lambda kept, s: F.when(F.coalesce(F.try_element_at(kept, F.lit(-1))["end"] <= s["start"], F.lit(True)), F.concat(kept, F.array(s))).otherwise(kept)
    )


def span_list(spans: Column) -> Column:
    kind = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, precision: float = 0.995) -> DataFrame:
    """Spans of personal data in each document.

    Takes ``doc_id, text`` (other columns are ignored) and returns ``doc_id, n_email,
    n_ip, n_card, n_phone, base_sha256, spans``, one row per input row.  The counts and
    the digest cover the rules' spans; ``spans`` also holds those added by the trees, as
    ``kind:start:end`` in code points, ordered and joined by commas.  A null text
    counts as empty; without enough examples in the corpus nothing is added.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    ruled = docs.select("doc_id", text.alias("text")).withColumn("base", rule_spans(F.col("text")))
    spans = ruled.withColumn("proposed", proposals(F.col("text"), F.col("base")))
    spans = spans.select("doc_id", "base", "proposed", examples(F.col("text"), F.col("base"), F.col("proposed")).alias("examples")).checkpoint()
    names = list(features(F.lit(""), F.lit(""), F.lit("")))
    scorer = fit_scorer(spans.select("doc_id", F.inline("examples")), names, precision)
    if scorer is None:
        added = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    else:
        score, threshold = scorer
        accepted = F.expr(
            f"transform(filter(proposed, p -> not p.known and p.digits between 9 and 19 and {score} >= {threshold!r}D), "
            "p -> named_struct('start', p.start, 'kind', if(p.checked = 1 and p.digits >= 12 and p.brackets = 0, 2, 3), 'end', p.end))"
        )
        added = apart(accepted)
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)
    ]
    return spans.select(
        "doc_id",
        *counts,
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.sort_array(F.concat("base", added))).alias("spans"),
    )
