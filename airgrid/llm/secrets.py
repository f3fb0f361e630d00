"""Secret scan: candidate strings, and a random forest that removes false positives.

Every run of key-like characters with a digit and some length is a candidate.  One without a digit is
a candidate if it is assigned to a name with a secret word.  The forest looks at its length, its character transitions, how much of it a dictionary covers, the document's
path and the words beside it.  It is trained on labelled findings: the caller's, or examples made
from the known shapes of credentials and of harmless identifiers.
"""

from __future__ import annotations

import base64
import math
import random
import re
import string
from collections import Counter
from functools import cache

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.tables import free_name, per_batch, stored

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}")
DIGIT = re.compile(r"[0-9]")
#: Characters before a candidate that count as beside it.
NEAR_CHARS = 40
MASK = "[secret]"

#: Words beside a value that speak for and against a secret.
SECRET_WORDS = re.compile(r"passw(?:or)?d|pwd|secret|token|api.?key|access.?key|auth|bearer|credential|private", re.I)
#: The end of a text before a value that is assigned to a name with a secret word, but not to an author.
SECRET_NAME = re.compile(rf"(?:{SECRET_WORDS.pattern})(?!ors?\b)[\w.-]*[\"'`\])]*\s*(?:[:=]|:=|=>)\s*(?:bearer\s+|basic\s+)?[\"'`]?$", re.I)
HARMLESS_WORDS = re.compile(r"sha\d*|md5|checksum|digest|commit|uuid|guid|isbn|order|invoice|card|phone|version|build|id\b", re.I)
#: Paths that hold examples, fixtures and lock files.
HARMLESS_PATHS = re.compile(r"test|example|sample|fixture|mock|docs?/|\.lock|vendor", re.I)

FEATURES = (
    "length", "class_changes", "pair_likelihood", "dictionary_share", "digit_share", "upper_share", "different_share",
    "secret_words", "assigned", "harmless_words", "harmless_path", "names_secret",
)
MAX_TRAINING_ROWS = 50_000


@cache
def _dictionary(ranks: bytes) -> tuple[frozenset[str], dict[str, float]]:
    """The vocabulary's words of four and more letters, and log-likelihoods of letter pairs in them."""
    tokens = [base64.b64decode(line.split()[0]).decode("utf-8", "ignore").strip().lower() for line in ranks.splitlines() if line]
    words = frozenset(x for x in tokens if len(x) >= 4 and x.isascii() and x.isalpha())
    pairs, firsts = Counter(), Counter()
    for word in words:
        pairs.update(a + b for a, b in zip(word, word[1:]))
        firsts.update(word[:-1])
    return words, {p: math.log((n + 1) / (firsts[p[0]] + 26)) for p, n in pairs.items()}


def features(value: str, before: str, path: str | None, ranks: bytes) -> list[float]:
    """The ``FEATURES`` of a candidate."""
    words, pairs = _dictionary(ranks)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value]
    low, covered, i = value.lower(), 0, 0
    while i < len(low) - 3:
        size = next((n for n in range(min(12, len(low) - i), 3, -1) if low[i : i + n] in words), 0)
        covered, i = covered + size, i + max(1, size)
    steps = max(1, len(value) - 1)
    return [
        float(len(value)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / steps,
        sum(pairs.get(a + b, -7.0) for a, b in zip(low, low[1:])) / steps,
        covered / len(value),
        kinds.count("d") / len(value),
        kinds.count("u") / len(value),
        len(set(value)) / len(value),
        float(bool(SECRET_WORDS.search(before))),
        float(before.rstrip(" \"'").endswith(("=", ":"))),
        float(bool(HARMLESS_WORDS.search(before))),
        float(bool(HARMLESS_PATHS.search(path or ""))),
        float(bool(SECRET_WORDS.search(value))),
    ]


def candidates(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Candidates of ``docs`` (``doc_id``, ``text``, ``path``): ``doc_id``, ``first_char``, ``n_chars``, ``features``."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text, path in zip(*(column.to_pylist() for column in batch.columns)):
            for match in CANDIDATE.finditer(text or ""):
                start, value = match.start(), match[0]
                before = text[max(0, start - NEAR_CHARS) : start]
                if DIGIT.search(value) or SECRET_NAME.search(before):
                    rows.append((doc_id, start, len(value), features(value, before, path, ranks)))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.float64())]
        columns = list(zip(*rows)) or [()] * 4
        return pa.record_batch([pa.array(x, k) for x, k in zip(columns, kinds)], ["doc_id", "first_char", "n_chars", "features"])

    schema = "doc_id long, first_char long, n_chars long, features array<double>"
    return per_batch(docs.select("doc_id", "text", "path"), find, schema)


def made_findings(seed: int = 11, n: int = 300) -> list[tuple[str, str, str, float]]:
    """Made-up findings (value, text before, path, label) in the shapes of credentials and of harmless strings."""
    draw = random.Random(seed)
    text = lambda alphabet, size: "".join(draw.choices(alphabet, k=size))
    hexes, upper, mixed = "0123456789abcdef", string.ascii_uppercase + string.digits, string.ascii_letters + string.digits
    keys = ("password=", 'token = "', "api_key: ", 'secret="', "Authorization: Bearer ", "the access key ")
    words = "correct horse battery staple purple river window garden silver monkey coffee winter dragon summer orange planet".split()
    names = ("user_password", "get_access_token", "your-api-key-here", "config/secret_value", "read_private_key", "PasswordFieldName", "insert-token-here")
    rows = []
    for _ in range(n):
        key = draw.choice(keys)
        rows += [
            ("AKIA" + text(upper, 16), draw.choice(("the ", "key ", "", "with ", "aws ", "AWS_KEY=")), "src/a", 1.0),
            (text(hexes, draw.choice((16, 18, 24, 32, 40, 64))), key, "src/a", 1.0),
            (text(mixed, draw.randint(16, 48)), key, "src/a", 1.0),
            ("ghp_" + text(mixed, 36), draw.choice(("use ", "", key)), "src/a", 1.0),
            (text(string.ascii_letters, draw.randint(12, 40)), draw.choice(keys[:5]), "src/a", 1.0),
            (draw.choice(("", "-", "_")).join(draw.sample(words, draw.randint(3, 5))), draw.choice(keys[:5]), "src/a", 1.0),
            (draw.choice(names), draw.choice(keys[:5]), "src/a", 0.0),
            (text(string.digits, draw.randint(12, 19)), draw.choice(("the ", "order ", "card ", "", "and ", "order=", "?page=")), "src/a", 0.0),
            (text(hexes, draw.choice((32, 40, 64))), draw.choice(("sha256 ", "commit ", "md5: ", "checksum = ", "commit=")), "src/a", 0.0),
            ("-".join(text(hexes, k) for k in (8, 4, 4, 4, 12)), draw.choice(("uuid ", "id: ", "", "id=")), "src/a", 0.0),
            (f"20{text('012', 1)}{text('0123456789', 1)}-0{text('123456789', 1)}-1{text('0123456789', 1)}-report", draw.choice(("the ", "?name=")), "src/a", 0.0),
            (draw.choice(("section", "chapter-number", "version", "paragraph")) + "-" + text(string.digits, 5), draw.choice(("see ", "?part=")), "src/a", 0.0),
            (text(hexes, 32), key, "tests/fixtures/example", 0.0),
        ]
    return rows


def train(spark: SparkSession, ranks: bytes, findings: DataFrame | None = None) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings (``features``, ``label``), at most ``MAX_TRAINING_ROWS`` of them."""
    if findings is None:
        rows = [(features(value, before, path, ranks), label) for value, before, path, label in made_findings()]
        findings = spark.createDataFrame(rows, "features array<double>, label double")
    rows = findings.limit(MAX_TRAINING_ROWS).select(array_to_vector("features").alias("features"), "label")
    return RandomForestClassifier(numTrees=40, maxDepth=7, seed=5).fit(rows)


def find_secrets(docs: DataFrame, ranks: bytes, model: RandomForestClassificationModel | None = None) -> DataFrame:
    """Judge all candidates in ``docs`` (``doc_id``, ``text``, ``path``).

    Returns ``doc_id``, ``first_char`` and ``n_chars`` of the candidate, ``probability`` and ``is_secret``.  Null and empty
    texts have no candidates; a repeated document repeats its rows.
    """
    model = model or train(docs.sparkSession, ranks)
    found = stored(candidates(docs, ranks), "candidates").withColumn("features", array_to_vector("features"))
    return model.transform(found).select(
        "doc_id", "first_char", "n_chars", vector_to_array("probability")[1].alias("probability"), (F.col("prediction") == 1).alias("is_secret")
    )


def mask_secrets(docs: DataFrame, ranks: bytes, model: RandomForestClassificationModel | None = None, path: str = "path") -> DataFrame:
    """``docs`` with ``MASK`` in place of every secret in ``text``; all rows and columns stay.

    ``path`` names the column that tells where a document comes from.  Findings are joined by a hash of id, text and path, so
    rows without an id, or with the same one, are each masked by their own findings.
    """
    key, places, done = (free_name(docs, name) for name in ("_key", "_spans", "_before"))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text", path))
    spans = (
        find_secrets(keyed.select(F.col(key).alias("doc_id"), "text", F.col(path).alias("path")), ranks, model)
        .filter("is_secret")
        .groupBy(F.col("doc_id").alias(key))
        .agg(F.array_sort(F.collect_set(F.struct("first_char", "n_chars"))).alias(places))
    )
    before = F.expr(
        f"""aggregate({places}, struct('' AS done, 0L AS at), (s, x) -> struct(
            concat(s.done, substring(text, CAST(s.at + 1 AS INT), CAST(greatest(0L, x.first_char - s.at) AS INT)), '{MASK}') AS done,
            x.first_char + x.n_chars AS at))"""
    )
    joined = keyed.join(spans, key, "left").withColumn(done, before)
    masked = F.expr(f"concat({done}.done, substring(text, CAST({done}.at + 1 AS INT)))")
    return joined.withColumn("text", F.when(F.col(places).isNull(), F.col("text")).otherwise(masked)).select(docs.columns)
