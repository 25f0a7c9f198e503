"""Synthetic document helpers and pure-Python reference implementations of the operators."""

import hashlib
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_sample_dir

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = "an be ción do el fa gü hi in jo ka lè mi no or pu ra so th ur".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "start",
    "size",
    "count",
    "draw",
    "id_hash",
    "_salt",
    "a.b",
)


def create_df(spark: SparkSession, ddl: str, records) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *[F.lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names)],
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale)}/{name}.parquet").to_pylist()


def uses_python_udf(df: DataFrame, capsys) -> bool:
    df.explain()
    return bool(re.search("Python|Arrow|Pandas", capsys.readouterr().out))


def generate_text(seed: int, count: int) -> str:
    rng = Random(seed)
    words = (rng.choices(SYLLABLES, k=rng.randint(1, 4)) for _ in range(count))
    return " ".join(map("".join, words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_connected_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, by brute-force search."""
    components = {}
    for root in sorted(nodes):
        stack = [] if root in components else [root]
        while stack:
            node = stack.pop()
            components[node] = root
            neighbors = [
                other
                for other in nodes
                if other not in components and has_edge(node, other)
            ]
            components.update(dict.fromkeys(neighbors, root))
            stack += neighbors
    return components


def reference_span_removal(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple], bytes]]:
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + window] for t in encoded for i in range(len(t) - window + 1)
    )
    results = []
    for text in encoded:
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                mask[i : i + window] = b"\x01" * window
        spans = [match.span() for match in re.finditer(b"\x01+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(text, mask) if not removed))
        )
    return results
