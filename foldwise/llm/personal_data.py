"""Personal data: validated formats, and spans that boosted trees accept by format and context.

Every match of a validated format (mail address, network address, payment card,
phone number) is kept. Looser patterns then propose further spans in the rest of
the text. For many of these the text itself holds evidence: check digits of bank
accounts, a spelled-out "(at)", the word "phone" in front. Such spans are kept or
dropped by it, and teach gradient-boosted trees to judge the spans without evidence.
The least score accepted is calibrated for each kind on documents kept apart.
Texts are read once, by SQL functions, row by row and without a shuffle.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import let, stored, texts

LOCAL = "A-Za-z0-9._%+-"
PART = r"0*(?:[01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])"
#: The digits that a match must have are part of a pattern where longer or shorter runs can't hold another match.
BASE = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9](?:[\x20().-]*+[0-9]){8,14}+(?![\x20().-]*+[0-9])",
}
#: Generators of further candidates: spelled-out mail addresses, loosely grouped digits, bank account numbers.
LOOSE = {
    "email_like": rf"(?<![{LOCAL}])[{LOCAL}]++\x20?(?:@|[(\[]at[)\]]|\x20at)\x20?[A-Za-z0-9-]++"
                  r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z]{2,63}+)++",
    "number_like": r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,2}+[0-9]){7,18}+(?![0-9])",
    "account_like": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}+(?![A-Za-z0-9])",
}
KINDS = [*BASE, *LOOSE]
#: What a text with a match must hold; quick to rule out for most texts.
GATES = {
    "email": "@", "ip": "[0-9][.][0-9]", "card": r"[0-9][0-9\x20-][0-9]", "phone": r"\+[0-9]",
    "email_like": r"(?:@|[(\[]at[)\]]|\x20at)\x20?[A-Za-z0-9-]++(?:\.|\x20?[(\[]dot|\x20dot)",
    "number_like": r"[0-9][0-9\x20().-]{0,2}[0-9]", "account_like": "[A-Z]{2}[0-9]{2}",
}
CONTEXT = r"(?i)(?:phone|tel|call|mobile|fax|mail|contact|card|visa|account|iban|ssn|passport|address)[^\n]{0,16}$"
SPAN = "struct<start:int,end:int,value:string,before:string>"
#: Matches are placed in blocks, so that the cost of a text grows with its length alone.
BLOCK = 256


def located(text: Column, kind: str) -> Column:
    """Start, end, value and the characters before each match of a kind, from the pieces around the matches."""
    pattern = (BASE | LOOSE)[kind]
    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(24)).alias("before"),
                                                   value.alias("value")))
    found = F.filter(found, lambda x: x["value"].isNotNull())

    def place(block: Column, at: Column) -> Column:
        def add(done: Column, x: Column) -> Column:
            start = done["at"] + x["gap"]
            end = start + F.length(x["value"])
            return F.struct(end.alias("at"), F.array_append(done["spans"], F.struct(
                start.alias("start"), end.alias("end"), x["value"].alias("value"), x["before"].alias("before"))).alias("spans"))

        return F.aggregate(block, F.struct(at.alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")), add)

    def join(done: Column, block: Column) -> Column:
        return let(place(block, done["at"]), lambda x: F.struct(
            x["at"].alias("at"), F.array_append(done["blocks"], x["spans"]).alias("blocks")))

    def whole(matches: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / BLOCK).cast("int")),
                             lambda b: F.slice(matches, b * BLOCK + 1, BLOCK))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
        return F.flatten(F.aggregate(blocks, start, join)["blocks"])

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(GATES[kind]), let(found, lambda x: F.when(F.size(x) == 0, none).otherwise(whole(x)))).otherwise(none)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check-sum of payment cards."""
    def weighed(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Validated spans by kind: leftmost matches without overlap; failing ones are dropped without another try."""
    spans = {kind: located(text, kind) for kind in BASE}
    spans["ip"] = F.filter(spans["ip"], lambda s: s["value"].rlike(rf"^{PART}(?:\.{PART}){{3}}$"))
    spans["card"] = F.filter(spans["card"], lambda s: luhn(F.regexp_replace(s["value"], r"[\x20-]", "")))
    return spans


def masked(text: Column) -> Column:
    """``text`` with every match of a validated format blanked out, so that later spans are new."""
    for kind, pattern in BASE.items():
        pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                            lambda gap, value: F.concat(gap, F.coalesce(F.repeat(F.lit("_"), F.length(value)), F.lit(""))))
        text = F.when(text.rlike(GATES[kind]), F.array_join(pieces, "")).otherwise(text)
    return text


def features(span: Column) -> list[Column]:
    """Format and context of a span, without the plus sign and check-sum that decide the validated formats."""
    value, before = F.ltrim(span["value"], F.lit("+")), F.rtrim(span["before"], F.lit("+"))
    return [x.cast("double") for x in (
        F.regexp_count(value, F.lit("[0-9]")), F.regexp_count(value, F.lit("[A-Za-z]")),
        F.regexp_count(value, F.lit(r"[\x20()-]")), F.regexp_count(value, F.lit(r"\.")),
        F.regexp_count(value, F.lit(r"@|\bat\b")), F.length(value), before.rlike("[A-Za-z0-9_=\"']$"),
        before.rlike(CONTEXT))]


def account_checks(value: Column) -> Column:
    """Whether a bank account number passes its check digits: the remainder by 97 is 1 (letters count from A = 10)."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.left(compact, F.lit(4)))

    def add(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), add) == 1


def evidence(kind: str, span: Column) -> Column:
    """1 where the text shows that a loose candidate is personal data, 0 where it shows the opposite, null where neither."""
    value, before = span["value"], span["before"]
    if kind == "account_like":
        return account_checks(value).cast("int")
    if kind == "email_like":  # "look at example.org" is prose
        spelled_out = value.rlike(r"[(\[]at[)\]]|\x20at\x20.*(?:\x20dot\x20|[(\[]dot)")
        return F.when(spelled_out, 1).when(value.rlike(r"\x20at\x20") & ~before.rlike(CONTEXT), 0)
    digits, grouped = F.regexp_count(value, F.lit("[0-9]")), value.rlike(r"[0-9)][\x20().-]+[0-9]")
    part_of_more = before.rlike("[A-Za-z0-9_=#/.-]$") | value.rlike("^(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]")
    return F.when(part_of_more, 0).when(before.rlike(CONTEXT) & digits.between(9, 16), 1).when(~grouped, 0)


class SpanModel(NamedTuple):
    """Boosted trees and the least score accepted of each loose kind. A tree is a leaf's value or (feature, cut, below, above)."""

    trees: list
    weights: list[float]
    thresholds: dict[str, float]

    def score(self, f: Column) -> Column:
        """Score of an array of features."""
        def value(tree) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(tree)
            number, cut, below, above = tree
            return F.when(f[number] <= cut, value(below)).otherwise(value(above))

        return sum((weight * value(tree) for weight, tree in zip(self.weights, self.trees, strict=True)), F.lit(0.0))


def _read_tree(lines: list[str]):
    """The tree at the head of a model's printed lines, which it takes off the list."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return float(line.split()[1])
    number, cut = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    below = _read_tree(lines)
    lines.pop(0)  # the opposite condition
    return int(number), float(cut), below, _read_tree(lines)


def propose_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each row: validated ones and loose candidates, with ``label`` and features ``f``.

    The label of a validated span is 1, that of a candidate follows from its evidence.
    """
    def named(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"),
            (evidence(kind, s) if kind in LOOSE else F.lit(1)).cast("int").alias("label"), F.array(*features(s)).alias("f")))

    base = F.concat(*(named(kind, found) for kind, found in base_spans(F.col("text")).items()))
    rest = F.when(F.size("spans") > 0, masked(F.col("text"))).otherwise(F.col("text"))
    loose = F.concat(*(named(kind, located(F.col("rest"), kind)) for kind in LOOSE))
    return texts(docs).withColumn("spans", base).withColumn("rest", rest).select("doc_id", F.concat("spans", loose).alias("spans"))


#: The loose kind that a validated span is an example of.
EXAMPLE_OF = {"email": "email_like", "card": "number_like", "phone": "number_like"} | {kind: kind for kind in LOOSE}


def learn_spans(proposed: DataFrame, most_patterns: int = 20_000, precision: float = 0.9, trees: int = 10) -> SpanModel:
    """Learn from all proposed spans with a label how to judge those without one.

    Equal features are counted first; at most ``most_patterns`` different ones, drawn
    by hash and weighted by their counts, are fitted. For each kind the threshold is
    the least score at which ``precision`` of the labelled spans above it, in the half
    of the documents kept apart, are personal data. Where a kind has none of these, or
    all labels agree, only evidence decides.
    """
    kinds = F.create_map(*[F.lit(x) for kind, like in EXAMPLE_OF.items() for x in (KINDS.index(kind), like)])
    spans = proposed.select((F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("apart"), F.explode("spans").alias("s"))
    seen = stored(spans.select("apart", F.try_element_at(kinds, "s.rank").alias("kind"), "s.label", "s.f")
                  .where("kind is not null and label is not null").groupBy("apart", "kind", "label", "f").agg(F.count("*").alias("n")),
                  "span-examples")
    examples = seen.where("not apart").orderBy(F.xxhash64("f", "kind", "label")).limit(most_patterns)
    if examples.select("label").distinct().count() < 2:
        return SpanModel([], [], {})
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=7, stepSize=0.3, weightCol="n").fit(
        examples.select("label", "n", array_to_vector("f").alias("features")))
    fitted = SpanModel([_read_tree(tree.toDebugString.splitlines()[1:]) for tree in model.trees], list(model.treeWeights), {})
    steps = (seen.where("apart").groupBy("kind", F.floor(fitted.score(F.col("f")) * 1000).alias("step"))
             .agg(F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n")).orderBy(F.desc("step")).collect())
    sums = dict.fromkeys(LOOSE, (0, 0))
    for row in steps:  # a score has a few thousand steps at most
        good, n = sums[row["kind"]]
        sums[row["kind"]] = good, n = good + row["good"], n + row["n"]
        if good >= precision * n:
            fitted.thresholds[row["kind"]] = row["step"] / 1000
    return fitted


def choose_spans(proposed: DataFrame, model: SpanModel | None) -> DataFrame:
    """The proposed spans that are kept; without a ``model`` the validated ones alone."""
    def kept(s: Column) -> Column:
        if model is None:
            return s["rank"] < len(BASE)
        likely = F.lit(False)
        for kind, threshold in model.thresholds.items():
            likely |= (s["rank"] == KINDS.index(kind)) & (let(s["f"], model.score) >= threshold)
        return F.coalesce(s["label"] == 1, likely)

    names = F.array(*map(F.lit, KINDS))
    return proposed.select("doc_id", F.transform(F.sort_array(F.filter("spans", kept)), lambda s: F.struct(
        names[s["rank"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def fit_span_model(docs: DataFrame) -> SpanModel:
    """A model of personal data learned from the spans in ``docs``."""
    return learn_spans(stored(propose_spans(docs), "proposed-spans"))


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end in code points, kind) of each row, by start, then by kind.

    Validated formats are always reported; with a ``model``, further candidates that
    evidence or the model speaks for follow. Repeated rows and null ids stay; a null or
    empty text has no spans.
    """
    return choose_spans(propose_spans(docs), model)


def learn_and_find(docs: DataFrame) -> DataFrame:
    """What ``find_personal_data`` gives with a model of the same documents, whose texts are read once for both."""
    proposed = stored(propose_spans(docs), "proposed-spans")
    return choose_spans(proposed, learn_spans(proposed))
