"""Search for secrets in texts, with a random forest that removes false positives.

Everything runs in Spark SQL functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.session import cut_lineage

# A run of key characters with a digit in it, not inside a longer run.  The sign = only ends one, so NAME=value gives the value.
CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]{0,200}[0-9])[A-Za-z0-9_+/-]{16,}={0,2}"
# Signed web tokens, passwords in addresses and quoted passwords: their place alone tells what they are.
CERTAIN = "|".join([
    r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s@/\"']{4,}(?=@)",
    r"(?<=[\"'])(?<=(?i:password|passwd|passphrase|pwd)[\"']?\s{0,3}[=:]\s{0,3}[\"'])[^\s\"']{6,}(?=[\"'])"])
CREDENTIAL = r"(?i)(token|secret|passw(or)?d|pwd|api.?key|access.?key|auth|credential)\W{0,4}$"
KNOWN_FORMAT = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9]{20,}|xox[abp]-[A-Za-z0-9-]{10,}|AIza[0-9A-Za-z_-]{35})$"
FEATURES = ["size", "transitions", "digits", "capitals", "distinct", "coverage", "in_path", "named", "assigned", "quoted"]
# A word of the dictionary is in at least so many documents, and in at least this share of them.
WORD_DOCUMENTS, WORD_SHARE = 3, 1e-5
WORD = r"(?<![a-z0-9_+/-])[a-z]{3,}+(?![0-9_+/-])"
TRAINING_ROWS = 20_000
MASK = "[SECRET]"


def find_candidates(docs: DataFrame) -> DataFrame:
    """Possible secrets of every document with the features that tell real ones from others.

    Returns ``doc_id``, ``candidate``, ``certain`` (one of the forms of ``CERTAIN``), ``before``
    (text in front of its first place) and ``FEATURES``.  A candidate that a document repeats is returned once.  Missing and
    empty texts have none.
    """
    hits = (docs.select("doc_id", "text", F.array_distinct(F.regexp_extract_all("text", F.lit(f"{CERTAIN}|{CANDIDATE}"), F.lit(0))).alias("found"))
            .where("size(found) > 0"))
    # The dictionary has the words that stand alone in enough documents; parts of keys do not count.
    least = max(WORD_DOCUMENTS, docs.count() * WORD_SHARE)
    words = (docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word"))
             .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("word"))
    found = cut_lineage(hits.select(
        "doc_id", "text", F.regexp_extract_all("text", F.lit(CERTAIN), F.lit(0)).alias("sure"), F.explode("found").alias("candidate")).withColumn(
        "at", F.expr("locate(candidate, text)")).select(
            "doc_id", "candidate", F.expr("array_contains(sure, candidate)").alias("certain"),
            F.expr("substring(text, greatest(1, at - 24), least(24, at - 1))").alias("before"),
            F.expr("substring(text, at + length(candidate), 1)").alias("after")))
    known = (found.select("candidate").distinct()
             .select("candidate", F.explode(F.expr("regexp_extract_all(lower(candidate), '[a-z]{3,}', 0)")).alias("word"))
             .join(words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered")))
    size = F.length("candidate")

    def share(pattern: str):
        return F.regexp_count("candidate", F.lit(pattern)) / size

    return found.join(known, "candidate", "left").select(
        "doc_id", "candidate", "certain", "before", size.cast("double").alias("size"),
        share("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])").alias("transitions"),
        share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"),
        (F.size(F.array_distinct(F.split("candidate", ""))) / size).alias("distinct"),
        (F.coalesce("covered", F.lit(0)) / size).alias("coverage"),
        F.col("before").rlike(r"[/\\.@?&][^\s=]*$").cast("double").alias("in_path"),
        F.col("before").rlike(CREDENTIAL).cast("double").alias("named"),
        F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double").alias("assigned"),
        (F.col("before").rlike(r"[\"']$") & F.col("after").rlike("[\"']")).cast("double").alias("quoted"))


def label_findings(candidates: DataFrame) -> DataFrame:
    """Findings whose kind is certain, with ``label`` 1 for secrets and 0 for others.

    Keys of a published format and mixed values assigned to a credential's name are
    secrets.  Plain numbers, parts of paths and strings made of usual words are not.
    """
    label = (F.when(F.col("candidate").rlike(KNOWN_FORMAT), 1.0)
             .when((F.col("digits") == 1) | (F.col("coverage") > 0.5) | (F.col("in_path") == 1), 0.0)
             .when((F.col("named") == 1) & (F.col("transitions") > 0.1), 1.0))
    return candidates.withColumn("label", label).where("label is not null")


def learn_secrets(labelled: DataFrame, rows: int = TRAINING_ROWS) -> RandomForestClassificationModel | None:
    """Fit the forest on about ``rows`` labelled findings at most, chosen by a hash.

    Returns None if the findings are not of both kinds.
    """
    counts = labelled.groupBy("label").count().collect()
    if len(counts) < 2:
        return None
    share = int(1_000_000 * min(1.0, rows / sum(n for _, n in counts)))
    sample = labelled.where(f"pmod(xxhash64(candidate, doc_id), 1000000) < {share}")
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=7, featuresCol="features").fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Candidates of every document with ``probability`` of being a secret and ``is_secret``.

    ``labelled`` has findings with ``FEATURES`` and ``label``; by default the certain ones
    among the candidates are used.  Without examples of both kinds, a candidate counts as a
    secret if a credential's name or a known format says so.  ``certain`` ones always do,
    and the forest does not learn from them.
    """
    candidates = cut_lineage(find_candidates(docs))
    model = learn_secrets(label_findings(candidates.where("not certain")) if labelled is None else labelled)
    if model is None:
        sure = (F.col("named") == 1) | F.col("candidate").rlike(KNOWN_FORMAT)
        scored = candidates.withColumn("probability", sure.cast("double"))
    else:
        scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates))
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    scored = scored.withColumn("probability", F.when(F.col("certain"), 1.0).otherwise(F.col("probability")))
    return scored.select("doc_id", "candidate", "certain", "before", "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; all rows and columns stay.

    Rows are told apart by id and text, so those without an id are masked too.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = (scan_secrets(rows.select(F.col("_row").alias("doc_id"), "text")).where("is_secret").groupBy(F.col("doc_id").alias("_row"))
             .agg(F.sort_array(F.collect_set(
                 F.when(~F.col("certain"), F.struct(F.length("candidate").alias("n"), "candidate"))), asc=False).alias("_secrets")))
    # What only its place gives away is masked there alone, as a password may be a usual word.
    placed = rows.join(found, "_row", "left").withColumn("_text", F.when(F.col("_secrets").isNotNull(), F.regexp_replace("text", CERTAIN, MASK)))
    masked = F.expr(f"aggregate(_secrets.candidate, _text, (t, s) -> replace(t, s, '{MASK}'))")
    return placed.withColumn(
        "text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)
