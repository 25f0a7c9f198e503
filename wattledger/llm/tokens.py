"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tiktoken import Encoding
from tokenizers import Tokenizer

from wattledger.llm.words import null_to_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

# The pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Anything but Latin, Greek, Cyrillic and common punctuation, on which all Unicode versions agree.
_UNSAFE_CHAR_PATTERN = re.compile(r"[^\x00-\u052f\u1e00-\u1eff\u2000-\u205f€]")
_STRETCH = 512
_DOCUMENT_BATCH_SIZE = 1000


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """An encoder that matches `tokenizers` for a JSON definition, without adding special tokens.

    For plain byte-level BPE, tiktoken produces the same ids five times faster, so it is used for
    any text on which the two libraries are known to agree.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._added = [token["content"] for token in config["added_tokens"]]
        self._quick = _as_tiktoken(config)
        self._general = None

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids, without truncation or padding."""
        if self._quick and self._is_ordinary(text):
            return self._quick.encode_ordinary(text)
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return self._general.encode(text, add_special_tokens=False).ids

    def _is_ordinary(self, text: str) -> bool:
        """Return whether the text is safe for the tiktoken fast path.

        It must have no added tokens, no unsafe characters, and no very long words or whitespace
        runs, which tiktoken handles poorly.
        """
        spans = (
            text[i : i + _STRETCH] for i in range(0, len(text) - _STRETCH, _STRETCH)
        )
        return (
            (text.isascii() or not _UNSAFE_CHAR_PATTERN.search(text))
            and not any(token in text for token in self._added)
            and all(" " in span.strip() for span in spans)
        )


def tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    *,
    max_tokens: int = 1024,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into chunks of at most `max_tokens`.

    Returns the id, the `carried` passthrough columns, `piece` (0-based chunk index), `start`,
    `length`, and `ids` as little-endian uint32. Only a document's first chunk may be short. Null or
    empty text yields one chunk containing `end_id`; rows with null or duplicate ids are treated as
    separate documents. The tokenizer definition is broadcast, so only the driver needs the file.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
                yield _chunk_batch(
                    batch.slice(start, _DOCUMENT_BATCH_SIZE),
                    encoder,
                    max_tokens,
                    end_id,
                )

    document = F.struct(id_column, *carried).alias("document")
    texts = documents.select(document, null_to_empty(text_column).alias("text"))
    chunk_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    chunks = texts.mapInArrow(
        tokenize, StructType([texts.schema["document"], *chunk_schema])
    )
    return chunks.select("document.*", *chunk_schema.names)


def _chunk_batch(
    batch: pa.RecordBatch, encoder: TextEncoder, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    chunks = []
    for row_index, text in enumerate(batch["text"]):
        ids = np.array([*encoder.encode(text.as_py()), end_id], TOKEN_ID_DTYPE)
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
        ):
            start = max(end - max_tokens, 0)
            chunks.append(
                (row_index, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    row_indices, chunk_indices, starts, lengths, ids = map(list, zip(*chunks))
    columns = [
        batch["document"].take(row_indices),
        pa.array(chunk_indices, pa.int32()),
        starts,
        lengths,
        ids,
    ]
    return pa.record_batch(
        columns, names=["document", "piece", "start", "length", "ids"]
    )


def _as_tiktoken(config: dict) -> Encoding | None:
    """Convert a tokenizer config to an equivalent tiktoken encoding.

    Returns None unless it is a plain byte-level BPE whose token ids follow merge order.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return None
    if not required_settings.items() <= pre_tokenizer.items():
        return None
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if any(
        vocab[prev] >= vocab[curr]
        for prev, curr in zip(merged_tokens, merged_tokens[1:])
    ):
        return None
    # The vocabulary stores printable bytes as is, and maps space and the rest to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    tokens = [token for token in vocab if len(token) == 1] + merged_tokens
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
    return Encoding(
        "corpus",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
