"""Finding credentials in texts, with a random forest that drops false positives.

Everything runs in the JVM: SQL functions find the candidates and describe them, and Spark ML
trains and applies the forest. A candidate is a run of 8 or more key-like characters with a digit, or 16 capitals,
or any value that is assigned to a credential's name.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.session import ensure_context_checkpoint

# Formats that providers document for their keys.
PROVIDERS = (r"^(AKIA|ASIA)[0-9A-Z]{16}$", r"^gh[pousr]_[A-Za-z0-9]{36}$", r"^glpat-[A-Za-z0-9_-]{20}$",
             r"^xox[abprs]-[A-Za-z0-9-]{10,}$", r"^[sr]k_live_[A-Za-z0-9]{16,}$", r"^AIza[A-Za-z0-9_-]{35}$")
# A name of a credential with an assignment, just before the value.
NAME = r"(?i:password|passwd|pwd|secret|token|credential|(?:api|access|auth|private)[_-]?key)"
ASSIGNMENT = r"(?i:s?)[\"']?\s{0,30}[:=]\s{0,30}[\"']?"
ASSIGNED = f"{NAME}{ASSIGNMENT}$"
# In quotes a value ends with them, else with white space; the first two conditions only save time.
VALUE = r"""(?:(?<=")[^"\r\n]++(?=")|(?<=')[^'\r\n]++(?=')|[^\s"']*[^\s"',;.)}\]>])"""
CANDIDATE = (rf"""(?<=[:=\s"'])(?<=[:=]\s{{0,30}}["']?)(?<={NAME}{ASSIGNMENT}){VALUE}"""
             r"|(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9]|[A-Z]{16})[A-Za-z0-9_+/-]{8,}+")
MASK = "[SECRET]"


def _row(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"].cast("bigint"), docs["text"].cast("string"))


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate with its place (from 0, in characters) and the characters around it."""
    text = F.col("text").cast("string")
    between = F.transform(F.split(text, CANDIDATE, -1), lambda x: F.struct(
        F.length(x).alias("size"), F.right(x, F.lit(80)).alias("before"), F.left(x, F.lit(20)).alias("after")))
    pieces = docs.where(text.isNotNull()).select(
        _row(docs).alias("row"), F.col("doc_id").cast("bigint"),
        F.posexplode(F.arrays_zip(between.alias("between"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("value"))))
    order = Window.partitionBy("row").orderBy("pos")
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    size = F.col("col.between.size") + F.coalesce(F.length("col.value"), F.lit(0))
    return (pieces.dropDuplicates(["row", "pos"])
            .select("row", "doc_id", F.col("col.value").alias("value"), F.col("col.between.before").alias("before"),
                    F.lead("col.between.after").over(order).alias("after"),
                    (F.sum(size).over(until) - F.length("col.value")).alias("start"))
            .where("value is not null"))


def dictionary(docs: DataFrame, size: int = 1000) -> list[str]:
    """The commonest words of 3 letters or more in all documents."""
    found = docs.select(F.explode(F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}]+")).alias("word"))
    top = found.where("length(word) >= 3").groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    return [r.word for r in top.collect()]


def described(found: DataFrame, common: list[str]) -> tuple[DataFrame, list[str]]:
    """Adds what the forest sees of a candidate and its surroundings; also returns the columns' names."""
    value, size = F.col("value"), F.length("value")
    share = lambda kind: F.length(F.regexp_replace(value, f"[^{kind}]", "")) / size
    changes = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
    words = F.filter(F.regexp_extract_all(F.lower(value), F.lit("[a-z]{3,}"), F.lit(0)),
                     lambda w: F.array_contains(F.array(*map(F.lit, common)).cast("array<string>"), w))
    columns = {
        "f_length": size.cast("double"), "f_digits": share("0-9"), "f_upper": share("A-Z"), "f_lower": share("a-z"),
        "f_hex": value.rlike("^[0-9a-fA-F]+$").cast("double"),
        "f_changes": (F.length(F.regexp_replace(value, changes, "\u0001")) - size) / size,
        "f_distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
        "f_dictionary": F.length(F.array_join(words, "")) / size,
        "f_path": F.length(F.regexp_replace(value, "[^/]", "")) + F.col("before").rlike(r"[/.@\\]$").cast("double"),
        "f_assigned": F.col("before").rlike(r"[:=]\s*[\"']?$").cast("double"),
        "f_named": F.col("before").rlike(r"(?i)(pass|pwd|secret|token|key|credential|auth)\w*\W*$").cast("double"),
        "f_quoted": (F.col("before").rlike("[\"']$") & F.coalesce(F.col("after"), F.lit("")).rlike("^[\"']")).cast("double"),
        "f_number": F.col("before").rlike(r"[0-9)+]\W?$").cast("double"),
    }
    return found.withColumns(columns), list(columns)


def labelled_by_rules(found: DataFrame) -> DataFrame:
    """Findings labelled 1 if they have a provider's format or are assigned to a credential's name, else 0."""
    return found.withColumn("label", (F.col("value").rlike("|".join(PROVIDERS)) | F.col("before").rlike(ASSIGNED)).cast("double"))


def training_sample(labelled: DataFrame, most: int) -> tuple[DataFrame, set[float]]:
    """About ``most`` findings of each label and kind of key, or all if there are fewer; also returns all labels."""
    kind = F.coalesce(*(F.when(F.col("value").rlike(p), F.lit(str(i))) for i, p in enumerate(PROVIDERS)),
                      F.lower(F.regexp_extract("before", f"({NAME}){ASSIGNMENT}$", 1)), F.lit(""))
    kinds = labelled.withColumn("kind", kind)
    # One row for each label and kind; the kinds are those of the patterns above.
    sizes = kinds.groupBy("label", "kind").count().collect()
    share = F.coalesce(*(F.when((F.col("label") == r.label) & (F.col("kind") == r.kind), F.lit(most / r["count"])) for r in sizes),
                       F.lit(1.0))
    return kinds.where(F.pmod(F.xxhash64("value", "before"), F.lit(1 << 30)) < share * (1 << 30)), {r.label for r in sizes}


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, least: float = 0.5, sample: int = 20_000) -> DataFrame:
    """Credentials in all documents: ``doc_id``, ``start``, ``length`` and the forest's ``score``.

    The forest learns from ``labelled``: columns ``value``, ``before``, ``after`` and ``label`` (1
    for a secret), by default the findings of ``docs`` labelled by rules. It takes about
    ``sample`` of each label and kind of key. If only one
    label occurs, all findings get that label. Null and empty texts have no findings; rows with
    equal ``doc_id`` and text are scanned once; other columns are ignored. ``row`` identifies the
    document where ``doc_id`` is null or repeated.
    """
    ensure_context_checkpoint(docs.sparkSession)
    found = candidates(docs).checkpoint()
    labelled = labelled_by_rules(found) if labelled is None else labelled
    some, labels = training_sample(labelled, sample)
    common = dictionary(docs)
    some, columns = described(some, common)
    some = some.select("label", *columns).checkpoint()
    result = ("row", "doc_id", "start", F.length("value").alias("length"))
    if len(labels) < 2:
        return found.where(F.lit(labels == {1.0})).select(*result, F.lit(1.0).alias("score"))
    assemble = VectorAssembler(inputCols=columns, outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=17).fit(assemble.transform(some))
    judged = forest.transform(assemble.transform(described(found, common)[0]))
    return judged.select(*result, vector_to_array("probability")[1].alias("score")).where(F.col("score") >= least)


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents with their columns, each secret in ``text`` replaced by a mask; ``n_chars`` follows if present."""
    spans = (find_secrets(docs).groupBy(F.col("row").alias("found_in"))
             .agg(F.reverse(F.sort_array(F.collect_list(F.struct("start", "length")))).alias("spans")))
    # The columns travel as one, so their names can't clash with those used here.
    whole = docs.select(F.struct("*").alias("doc"), _row(docs).alias("id_and_text"))
    joined = whole.join(spans, whole["id_and_text"] == spans["found_in"], "left")
    masked = F.aggregate("spans", F.col("doc.text").cast("string"), lambda text, s: F.overlay(
        text, F.lit(MASK), s["start"].cast("int") + 1, s["length"].cast("int")))
    joined = joined.select("doc", "spans", F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(masked).alias("masked"))
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = (F.when(F.col("spans").isNull(), F.col("doc.n_chars"))
                              .otherwise(F.length("masked").cast(docs.schema["n_chars"].dataType)))
    return joined.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in all documents."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("row")
