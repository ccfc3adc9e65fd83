"""Personal data in documents: strict patterns first, boosted trees for the rest.

Emails, IP addresses, card numbers and phone numbers follow strict formats and are always
found. Anything else that looks unlike a word - long or with digits - is a candidate, and so is
any value given to a word like "password"; such a value counts as a whole. Boosted trees judge
candidates by their format and by the text in front of them. They learn from the documents
themselves: candidates that a strict rule confirms are the positive examples, all others the
negative ones, so what they add resembles confirmed finds. The threshold is the lowest score
with the wanted precision on examples kept out of the fit. Secrets and card numbers that a
strict rule confirms are found in any case, whatever the trees have learned.

Everything is worked out row by row with Spark's own expressions; no text is shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mazorca.llm.tables import cut_lineage, free_name, table

# Possessive forms and looks behind keep these linear on long runs without changing what they match.
_LOCAL, _DOMAIN = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_DOMAIN}++(?:\.{_DOMAIN}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_SIGNS = "A-Za-z_%+@/-"  # the hyphen stays last, where it stands for itself
CANDIDATE = (rf"(?<![.0-9{_SIGNS}])(?=[.{_SIGNS}]*+[0-9]|[.{_SIGNS}]{{24}})"
             rf"[.0-9{_SIGNS}]{{3,}}[0-9{_SIGNS}]")  # without the full stop of a sentence
OTHER = "other"  # kind of the spans that the trees add
CONTEXT = 24  # characters in front of a candidate
_SECRET = r"(?i:token|secret|passw(?:or)?d|pwd|api[_ -]?key|access[_ -]?key)"
SECRET_WORDS = rf"{_SECRET}[\s=:\"']*$"
_GIVEN = rf"{_SECRET}[\"']?\s*+[=:]\s*+"
# a value in quotes ends with them, any other at a separator and without closing punctuation
ASSIGNED = rf"{_GIVEN}(?:[\"'][^\s\"']{{4,}}+|[^\s\"'<>,;&|]{{3,}}[^\s\"'<>,;&|.:)\]}}])"
WORDS = r"^\p{L}\p{Ll}*+(?:[-'/.]\p{L}\p{Ll}*+)*+\P{L}?$"  # one or more words without a space
CONTACT_WORDS = r"(?i)(?:phone|tel|mobile|fax|mail|card|iban|account|passport|ssn)\W{0,4}$"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
PRECISION = 0.98
TREES, DEPTH = 6, 3
_CHUNK = 64


def _luhn(digits: Column) -> Column:
    """True if the digits pass the Luhn check."""
    back = F.reverse(digits)
    value = lambda i: F.substring(back, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                        lambda s, i: s + F.when(value(i) > 9, value(i) - 9).otherwise(value(i)))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _running(values: Column) -> Column:
    """Sums of the elements before each element. Done in chunks, so that the cost of growing
    arrays stays small for texts with very many matches."""
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _CHUNK).cast("int")),
                         lambda c: F.slice(values, c * _CHUNK + 1, F.lit(_CHUNK)))
    grown = lambda a: F.aggregate(a, F.array(F.lit(0)), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x)))
    firsts = grown(F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda s, x: s + x)))
    return F.flatten(F.zip_with(chunks, F.slice(firsts, F.lit(1), F.size(chunks)), lambda c, first: F.transform(
        F.slice(grown(c), F.lit(1), F.size(c)), lambda x: x + first)))


def _with_matches(df: DataFrame, text: str, pattern: str, out: str) -> DataFrame:
    """``df`` with ``out``, an array of (start, end, match, before) for every match, leftmost
    first and not overlapping, in characters; ``before`` is the text right in front of it."""
    found, parts = f"{out}_found", f"{out}_parts"
    df = df.withColumn(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    df = df.withColumn(parts, F.when(F.size(found) > 0, F.split(text, pattern)))
    sizes = F.zip_with(parts, found, lambda p, m: F.char_length(p) + F.coalesce(F.char_length(m), F.lit(0)))
    df = df.withColumn(f"{out}_at", F.when(F.size(found) > 0, _running(sizes)))
    start = F.zip_with(parts, f"{out}_at", lambda p, at: F.struct(
        (at + F.char_length(p)).alias("start"), F.right(p, F.lit(CONTEXT)).alias("before")))
    spans = F.zip_with(F.slice(start, F.lit(1), F.size(found)), found, lambda s, m: F.struct(
        s["start"].alias("start"), (s["start"] + F.char_length(m)).alias("end"), m.alias("match"), s["before"].alias("before")))
    empty = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")
    return df.withColumn(out, F.when(F.size(found) > 0, spans).otherwise(empty)).drop(found, parts, f"{out}_at")


def _with_candidates(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with ``out``, the candidates in the form of ``_with_matches``: the values given to
    secret words, and what looks unlike a word outside of these."""
    given = f"{out}_given"
    df = _with_matches(_with_matches(df, text, CANDIDATE, out), text, ASSIGNED, given)

    def value(s: Column) -> Column:
        name = F.regexp_extract(s["match"], rf"^{_GIVEN}[\"']?", 0)
        return F.struct((s["start"] + F.char_length(name)).alias("start"), s["end"].alias("end"),
                        F.substring(s["match"], F.char_length(name) + 1, F.char_length(s["match"])).alias("match"),
                        F.right(F.concat(s["before"], name), F.lit(CONTEXT)).alias("before"))

    df = df.withColumn(given, F.transform(given, value))
    apart = lambda s: ~F.exists(given, lambda g: (g["start"] < s["end"]) & (s["start"] < g["end"]))
    return df.withColumn(out, F.when(F.size(given) > 0, F.concat(given, F.filter(out, apart))).otherwise(
        F.col(out))).drop(given)


def _features(match: Column, before: Column) -> list[Column]:
    """Format and context of a candidate as numbers."""
    size = F.char_length(match)
    share = lambda signs: F.regexp_count(match, F.lit(signs)) / size
    flag = lambda c: c.cast("double")
    return [size.cast("double"), share("[0-9]"), share("[a-f]"), share("[A-Z]"), share("[^0-9A-Za-z]"),
            F.regexp_count(match, F.lit("[0-9][^0-9]|[^0-9][0-9]")).cast("double"), share("[aeiouAEIOU]"),
            flag(match.contains("@")), flag(match.rlike(r"^[\x00-\x7F]*$")),
            flag(before.rlike(r"[=:\"']\s*$")), flag(before.rlike(CONTACT_WORDS)), flag(before.rlike(r"[0-9)+]\W*$"))]


def _certain(match: Column, before: Column) -> Column:
    """True for card numbers and for secrets: what follows a secret word and is in quotes or
    unlike a word."""
    card = F.when(match.rlike("^[0-9]{12,19}$"), _luhn(match)).otherwise(False)
    telling = ~match.rlike(WORDS) | before.rlike("[=:]\\s*[\"']$")
    return F.coalesce(card | (before.rlike(SECRET_WORDS) & (F.char_length(match) >= 8) & telling), F.lit(False))


def _confirmed(match: Column, before: Column) -> Column:
    """True where a strict rule says that a candidate is personal data, a part of it or a secret."""
    strict = [match.rlike(f"^{PATTERNS['email']}"), match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}\b"),
              before.rlike(r"\+[0-9][\s().0-9-]*$")]
    return F.coalesce(strict[0] | strict[1] | strict[2], F.lit(False)) | _certain(match, before)


def _tree(node, features: Column) -> Column:
    """A fitted regression tree as an expression over the features."""
    if not node.getClass().getSimpleName().startswith("Internal"):
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(F.get(features, F.lit(split.featureIndex())) <= float(split.threshold()),
                  _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class CandidateModel:
    """Boosted trees and the lowest margin that counts as personal data."""

    def __init__(self, trees: GBTClassificationModel | None, least: float = 0.0):
        self.trees, self.least = trees, least

    def accepts(self, features: Column) -> Column:
        if self.trees is None:
            return F.lit(False)
        roots = [(t._java_obj.rootNode(), w) for t, w in zip(self.trees.trees, self.trees.treeWeights)]
        margin = lambda known: sum((_tree(root, known) * w for root, w in roots), F.lit(0.0))
        # as a lambda's argument, the features are worked out once and not again at every node
        return F.element_at(F.transform(F.array(features), margin), 1) >= self.least


def fit(docs: DataFrame, text_col: str = "text", precision: float = PRECISION) -> CandidateModel:
    """Fit the trees on all different candidates of ``docs`` but a quarter, picked by a hash, which
    sets the threshold. Without enough examples of both kinds, or if no threshold reaches the
    precision, the trees add nothing."""
    text = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = _with_candidates(text, "text", "found").select(
        F.inline_outer("found")).filter("match IS NOT NULL")
    known = found.groupBy("match", "before").agg(
        F.max(_confirmed(F.col("match"), F.col("before")).cast("double")).alias("label"))
    rows = cut_lineage(known.select(
        "label", (F.pmod(F.xxhash64("match", "before"), F.lit(4)) == 0).alias("test"),
        array_to_vector(F.array(*_features(F.col("match"), F.col("before")))).alias("features")))
    counts = {y: min(tests, n - tests) for y, n, tests in rows.groupBy("label").agg(F.count("*"), F.count_if("test")).collect()}
    if min(counts.get(y, 0) for y in (0.0, 1.0)) < 5:
        return CandidateModel(None)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(rows.filter("NOT test"))
    scored = trees.transform(rows.filter("test")).select(vector_to_array("rawPrediction")[1].alias("margin"), "label")
    # few rows: there are no more margins than combinations of leaves
    margins = scored.groupBy("margin").agg(F.sum("label").alias("right"), F.count("*").alias("seen")).collect()
    best, right, seen = None, 0.0, 0
    for r in sorted(margins, reverse=True):
        right, seen = right + r.right, seen + r.seen
        if right / seen >= precision:
            best = r.margin
    # rawPrediction is twice the weighted sum of the trees
    return CandidateModel(trees, best / 2 - 1e-9) if best is not None else CandidateModel(None)


def with_spans(docs: DataFrame, model: CandidateModel, text: str, base: str, spans: str) -> DataFrame:
    """``docs`` with two more columns: ``base``, the strict finds, and ``spans``, these and what
    is added as ``other``, both arrays of (start, kind_no, kind, end) in order. What the trees add
    never overlaps strict finds; a secret may reach beyond a strict find inside it."""
    work = [f"{spans}_{k}" for k in (*PATTERNS, OTHER)]
    for name, pattern in zip(work, PATTERNS.values()):
        docs = _with_matches(docs, text, pattern, name)
    docs = _with_candidates(docs, text, work[-1])
    span = lambda k, kind: lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("kind_no"),
                                              F.lit(kind).alias("kind"), s["end"].alias("end"))
    passes = lambda kind: lambda s: _valid(kind, s["match"])
    strict = [F.transform(F.filter(name, passes(kind)), span(k, kind))
              for k, (name, kind) in enumerate(zip(work, PATTERNS))]
    docs = docs.withColumn(base, F.array_sort(F.concat(*strict)))
    clear = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    beyond = lambda s: ~F.exists(base, lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"]))
    new = F.filter(work[-1], lambda s: (_certain(s["match"], s["before"]) & beyond(s)) | (
        model.accepts(F.array(*_features(s["match"], s["before"]))) & clear(s)))
    docs = docs.withColumn(spans, F.array_sort(F.concat(base, F.transform(new, span(len(PATTERNS), OTHER)))))
    return docs.drop(*work)


def personal_data(docs: DataFrame, model: CandidateModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return doc_id, base and spans (see ``with_spans``) for every row. Null and empty texts
    have no spans; repeated rows each keep a row; other columns are not read."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return with_spans(texts, model, "text", "base", "spans").select("doc_id", "base", "spans")


def redacted(docs: DataFrame, model: CandidateModel, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind in angle brackets. Where
    spans overlap, one replacement stands for all. Null texts stay null."""
    text, base, spans = (free_name(docs, n) for n in ("redact_text", "redact_base", "redact_spans"))
    found = with_spans(docs.withColumn(text, F.coalesce(F.col(text_col), F.lit(""))), model, text, base, spans)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(F.col(text), done["at"] + 1, s["start"] - done["at"])
        new = F.concat(done["parts"], F.array(gap, F.concat(F.lit("<"), s["kind"], F.lit(">"))))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], new).otherwise(done["parts"]).alias("parts"))

    clean = F.aggregate(spans, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(F.col(text), done["at"] + 1, F.char_length(text))))
    changed = F.when(F.size(spans) > 0, clean).otherwise(F.col(text_col))
    return found.withColumn(text_col, changed).drop(text, base, spans)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: strict finds by kind, their digest and all spans."""
    docs = table(spark, base_dir, "documents")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind_no"] == k)).cast("long")
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return personal_data(docs, fit(docs)).select(
        "doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)],
        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
