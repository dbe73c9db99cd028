"""Credentials in texts: candidates by pattern, false positives removed by a random forest.

Candidates are long runs of key-like characters with a digit or a key's prefix,
and values assigned to a name such as ``token``.  The forest judges each by its length, how often
neighbouring characters change their kind, how much of it consists of words that
its document uses elsewhere, the path it comes from, the words before it, and
forms of its own such as a UUID or the prefix of a service's keys.
It learns from the findings of ``secret_examples``, so that a verdict does not
depend on what else a corpus holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.secret_examples import HEX, labelled_texts
from moodline.llm.text_arrays import free_name
from moodline.session import cut_lineage

#: A whole run of key-like characters, with the padding of encoded data; the name in ``NAME=value`` is none.
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?!=[^\s=])={0,2}", re.ASCII)
CREDENTIAL = r"token|secret|passw|pwd|api.?key|access.?key|private.?key|credential"
#: The value assigned to a credential's name, which may have more words after it.
ASSIGNED = re.compile(rf"(?:{CREDENTIAL})[\s\S]{{0,30}}?[:=]\s*[\"']?([^\s\"']{{8,}})", re.IGNORECASE)
#: What the text calls a value: a credential (group 1), or something public that looks alike.
NAME = re.compile(rf"({CREDENTIAL})|sha-?\d|md5|commit|revision|digest|checksum|hash|etag|integrity|uuid|guid|base64", re.IGNORECASE)
#: How services start the keys that they give out.
KEY_PREFIX = re.compile(r"A[KS]IA[A-Z0-9]{12}|gh[a-z]_|github_pat_|glpat-|[a-z]k_(live|test)_|sk-|xox[a-z]-|AIza|eyJ|npm_|hf_")
UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
#: Code or a variable that stands for a value.
REFERENCE = re.compile(r"[$<{%]|[A-Za-z_][\w.]*[(\[]|[A-Za-z_]+(\.[A-Za-z_]+)+\W*$")
SAMPLE_PATH = re.compile(r"test|example|sample|doc|demo|fixture", re.IGNORECASE)
PLACEHOLDER = re.compile(r"x{4}|example|your|changeme|placeholder|dummy|12345", re.IGNORECASE)
LETTERS = re.compile(r"[a-z]{3,}")

FEATURES = ("length", "transitions", "digits", "distinct", "dictionary", "sample_path", "credential_name", "assigned", "quoted", "placeholder",
            "public_name", "key_prefix", "uuid", "reference", "hex", "capitals", "separators")

FINDING = "doc_key long, doc_id long, start int, length int, value_sha256 string, features array<double>"


def _kind(character: str) -> int:
    return 0 if character.islower() else 1 if character.isupper() else 2 if character.isdigit() else 3


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate, in order and without overlaps."""
    found = [m.span(1) for m in ASSIGNED.finditer(text)]
    found += [m.span() for m in RUN.finditer(text) if KEY_PREFIX.match(m.group()) or any(c.isdigit() for c in m.group())]
    out: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if not out or start >= out[-1][1]:
            out.append((start, end))
    return out


def describe(text: str, start: int, end: int, words: set[str], path: str) -> list[float]:
    """The values of ``FEATURES`` for one candidate; ``words``: other lower-case words of its document."""
    value, before = text[start:end], text[max(0, start - 40) : start]
    kinds = [_kind(c) for c in value]
    named = [bool(m.group(1)) for m in NAME.finditer(before)][-1:]
    known = sum(len(run) for run in LETTERS.findall(value.lower()) if run in words)
    return [
        float(len(value)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, len(value) - 1),
        kinds.count(2) / len(value),
        len(set(value)) / len(value),
        known / len(value),
        float(bool(SAMPLE_PATH.search(path))),
        float(named == [True]),
        float(bool(re.search(r"[:=]\s*[\"']?$", before))),
        float(before.endswith(('"', "'"))),
        float(bool(PLACEHOLDER.search(value))),
        float(named == [False]),
        float(bool(KEY_PREFIX.match(value))),
        float(bool(UUID.fullmatch(value))),
        float(bool(REFERENCE.match(value))),
        sum(c in HEX for c in value.lower()) / len(value),
        kinds.count(1) / len(value),
        sum(c in "-_/.:" for c in value) / len(value),
    ]


def plain_words(text: str, spans: list[tuple[int, int]]) -> set[str]:
    """Lower-case words of a text outside its candidates, which would otherwise vouch for themselves."""
    ends = [0, *(end for _, end in spans)]
    rest = " ".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(text)], strict=True))
    return set(LETTERS.findall(" ".join(w for w in rest.lower().split() if len(w) < 16)))


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """All candidates of all whole texts: where they are, a digest of the value, and features.

    ``docs``: doc_id, text and the column named by ``path``.  ``start`` counts
    code points from 1.  ``doc_key`` tells documents apart even where ids repeat.
    """
    rows = docs.select(document_key(path).alias("doc_key"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(path, F.lit("")).alias("path"), "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        schema = pa.schema([("doc_key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32()),
                            ("value_sha256", pa.string()), ("features", pa.list_(pa.float64()))])
        for batch in batches:
            found = []
            for key, doc_id, where, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                spans = candidates(text or "")
                words = plain_words(text, spans) if spans else set()
                for start, end in spans:
                    features = describe(text, start, end, words, where)
                    digest = hashlib.sha256(text[start:end].encode()).hexdigest()
                    found.append((key, doc_id, start + 1, end - start, digest, features))
            if found:
                yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*found, strict=True), strict=True)), schema)

    return rows.mapInArrow(scan, FINDING)


def document_key(path: str = "source"):
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce(path, F.lit("")), F.coalesce("text", F.lit("")))


def known_findings() -> list[tuple[list[float], float]]:
    """Features and label of the findings that ship with the scan."""
    return [
        (describe(text, start, end, plain_words(text, [(start, end)]), path), float(label))
        for text, start, end, label, path in labelled_texts()
    ]


def fit_filter(
    spark: SparkSession, labelled: DataFrame | None = None, most_rows: int = 20_000, trees: int = 20, depth: int = 5
) -> RandomForestClassificationModel:
    """A forest from the known findings and, if given, ``labelled`` ones with value_sha256, features and label.

    It learns from at most ``most_rows`` labelled findings of each label, chosen
    by a hash of their value, so that many copies of one secret count once.
    """
    # One partition: the forest's samples depend on how rows are dealt out.
    sample = spark.createDataFrame(known_findings(), "features array<double>, label double").coalesce(1)
    if labelled is not None:
        known = labelled.where("label is not null").select("value_sha256", "features", "label").dropDuplicates(["value_sha256"])
        for label in (0, 1):
            part = known.where(F.col("label") == label).orderBy("value_sha256").limit(most_rows)
            sample = sample.unionByName(part.select("features", F.col("label").cast("double").alias("label")))
        sample = cut_lineage(sample)
    rows = sample.select(array_to_vector("features").alias("features"), "label")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(rows)


def scan_secrets(docs: DataFrame, path: str = "source", min_probability: float = 0.5, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate with the forest's ``probability`` that it is a secret, and ``is_secret``.

    ``labelled``: findings with value_sha256, features and label, as from an
    audit, from which the forest learns besides the known ones.  Texts without
    candidates, null or empty give no rows.  Columns of ``docs`` other than doc_id, text and ``path`` are ignored.
    """
    found = cut_lineage(find_candidates(docs, path))
    scored = fit_filter(docs.sparkSession, labelled).transform(found.withColumn("features", array_to_vector("features")))
    judged = scored.withColumn("probability", vector_to_array("probability")[1])
    return judged.select(
        "doc_key", "doc_id", "start", "length", "value_sha256", "probability", (F.col("probability") >= min_probability).alias("is_secret")
    )


def redact_secrets(docs: DataFrame, findings: DataFrame, path: str = "source", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with the secrets among ``findings`` replaced by ``mark``; all rows and columns stay."""
    key, found = free_name(docs, "secret_key"), free_name(docs, "secret_spans")
    spans = findings.where("is_secret").groupBy(F.col("doc_key").alias(key)).agg(
        F.sort_array(F.collect_set(F.struct("start", "length")), asc=False).alias(found)
    )
    marked = docs.withColumn(key, document_key(path)).join(spans, key, "left")
    clean = F.aggregate(found, F.col("text"), lambda text, span: F.overlay(text, F.lit(mark), span["start"], span["length"]))
    return marked.withColumn("text", F.coalesce(clean, "text")).select(*docs.columns)
