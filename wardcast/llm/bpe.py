"""Byte-pair encoding (BPE) and decoding with a fixed public vocabulary, using a pair occurrence index.

Each task deduplicates the words in a block of its partition and indexes the positions of every
adjacent symbol pair. It then processes the indexed merge ranks in ascending order, applies each merge
at all of its positions at once, and indexes the newly created pairs under their own ranks. No shuffle
is needed, and each word is scanned only once.
"""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length, sha2

from wardcast.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    run_start_mask,
    struct_array,
)
from wardcast.llm.pretokenising import WordSplitter
from wardcast.llm.tables import read_documents, resolve_tokenizer_path
from wardcast.llm.texts import (
    binary_array,
    dictionary_encode,
    flat_bytes,
    map_texts,
    text_blocks,
)
from wardcast.session import distribute_package

TOKENIZER_FILE = "word_bpe_49k.json"

# Each active rank costs a few array operations regardless of its position count; large blocks amortise this.
INDEX_BLOCK_BYTES = 8 << 20

_NONE = -1


def byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else the next unused code point from U+0100."""
    invisible = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


class MergeRules:
    """BPE merge rules ordered by rank, each a (left, right, merged) triple of symbol ids."""

    def __init__(self, rules: np.ndarray, n_symbols: int):
        self.rules, self._n_symbols = rules, n_symbols
        self._pairs = pd.Index(rules[:, 0] * n_symbols + rules[:, 1])
        creation_rank = np.full(n_symbols, _NONE)
        creation_rank[rules[:, 2]] = np.arange(len(rules))
        if (creation_rank[rules[:, :2]].max(axis=1) >= np.arange(len(rules))).any():
            raise ValueError(
                "a merge uses a symbol that a later merge makes, so ranks can't be applied in order"
            )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if no rule matches it."""
        return self._pairs.get_indexer(left.astype(np.int64) * self._n_symbols + right)


class PairIndex:
    """Words stored as linked lists of symbols, with an index from each active rank to its pair's positions.

    A merge can invalidate an indexed pair. Stale entries stay in the index and are skipped lazily.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: MergeRules):
        self._symbols, self._merges = symbols, merges
        self._next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._next[offsets[1:] - 1] = _NONE
        self._previous[offsets[:-1]] = _NONE
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._file(np.flatnonzero(self._next != _NONE))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols, with -1 where a symbol was merged into its left neighbour."""
        while self._active:
            self._merge(heapq.heappop(self._active))
        return self._symbols

    def _merge(self, rank: int) -> None:
        left, right, merged = self._merges.rules[rank].tolist()
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (self._symbols[positions] == left)
            & (self._symbols[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._next[positions]
        self._symbols[positions] = merged
        self._symbols[right_positions] = _NONE
        self._next[positions] = next_positions = self._next[right_positions]
        has_next = next_positions != _NONE
        self._previous[next_positions[has_next]] = positions[has_next]
        prev_positions = self._previous[positions]
        self._file(
            np.concatenate(
                [prev_positions[prev_positions != _NONE], positions[has_next]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in each run of a repeated symbol, keeping the first, the third and so on."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _file(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        run_starts = np.flatnonzero(run_start_mask(ranks))
        offsets = [*run_starts.tolist(), len(ranks)]
        for rank, start, stop in zip(ranks[run_starts].tolist(), offsets, offsets[1:]):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:stop])


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` file, with or without an end-of-word suffix.

    Token ids are packed as little-endian unsigned 32-bit integers, the format that training reads.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        if model["type"] != "BPE" or unsupported or decoder not in (None, "ByteLevel"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        added_vocab = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_vocab).items()
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        rules = np.array(
            [[vocab[left], vocab[right], vocab[left + right]] for left, right in pairs],
            np.int64,
        )

        self._splitter = WordSplitter(config)
        self._added_ids = np.array(
            [added_vocab[token] for token in self._splitter.added_tokens], np.int32
        )
        self._merges = MergeRules(rules.reshape(-1, 3), max(id_to_token) + 1)
        self._byte_ids = np.array([vocab[char] for char in byte_alphabet()], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in byte_alphabet()], np.int32
        )
        self._decodes_bytes = decoder == "ByteLevel"
        self._spellings = self._spell(
            [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        words, n_words = self._splitter.split(texts)
        words, word_indices = dictionary_encode(words)
        pa.default_memory_pool().release_unused()
        ids = self._encode_words(words).take(word_indices)
        n_bytes = segment_sums(pc.binary_length(ids).to_numpy(), n_words)
        return binary_array(flat_bytes(ids)[0], n_bytes).cast(pa.binary())

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each list of packed token ids to text, skipping out-of-vocabulary ids."""
        data, offsets = flat_bytes(packed)
        ids = data.view("<u4")
        in_vocab = ids < len(self._spellings)
        token_offsets = lengths_to_offsets(
            segment_sums(in_vocab, np.diff(offsets) // 4, np.int64)
        ).astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            token_offsets, self._spellings.take(ids[in_vocab])
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(tokens, b"").to_pylist()
            ],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        packed = self.encode(texts)
        decoded = pa.concat_arrays(
            [self.decode(packed[block]) for block in text_blocks(packed)]
        )
        return struct_array(token_ids=packed, decoded=decoded)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(words)
        first_pos = offsets[:-1]
        last_pos = offsets[1:] - 1
        symbols = self._byte_ids[data]
        symbols[last_pos] = self._last_byte_ids[data[last_pos]]
        symbols = PairIndex(symbols, offsets, self._merges).merge_all()
        for word_idx, added_idx in self._splitter.added_among(words):
            symbols[first_pos[word_idx] : last_pos[word_idx]] = _NONE
            symbols[last_pos[word_idx]] = self._added_ids[added_idx]
        is_token = symbols != _NONE
        return binary_array(
            symbols[is_token].astype("<u4"),
            4 * segment_sums(is_token, np.diff(offsets), np.int64),
        )

    def _spell(self, tokens: list[str]) -> pa.Array:
        """Return each token's decoded bytes, falling back to the UTF-8 encoding of the token string."""
        if not self._decodes_bytes:
            return pa.array([token.encode() for token in tokens], pa.binary())
        byte_map = {char: byte for byte, char in enumerate(byte_alphabet())}
        decoded = [
            (
                bytes(map(byte_map.get, tok))
                if byte_map.keys() >= set(tok)
                else tok.encode()
            )
            for tok in tokens
        ]
        return pa.array(decoded, pa.binary())


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    The ids match those of the ``tokenizers`` library without special tokens, truncation or padding; a
    special token that appears literally in the text gets its id. ``with_decoded`` also adds ``decoded``,
    the text decoded from the ids, in the same pass. Null or empty text has no tokens. Rows are encoded
    independently, regardless of their ids or duplicates, and existing output columns are overwritten.
    """
    tokenizer = BpeTokenizer(tokenizer_path)
    if with_decoded:
        result = map_texts(
            "text",
            tokenizer.round_trip,
            "token_ids binary, decoded string",
            INDEX_BLOCK_BYTES,
        )
        encoded_df = docs.withColumns(
            {"token_ids": result["token_ids"], "decoded": result["decoded"]}
        )
    else:
        encoded_df = docs.withColumn(
            "token_ids",
            map_texts("text", tokenizer.encode, "binary", INDEX_BLOCK_BYTES),
        )
    return encoded_df.withColumn(
        "n_tokens", (octet_length("token_ids") / 4).cast("long")
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the packed ``token_ids`` into ``decoded``, keeping special tokens. Null ids decode to ``''``.

    As in the ``tokenizers`` library, token strings are joined with spaces if the file defines no decoder.
    """
    distribute_package(df.sparkSession)
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(BpeTokenizer(tokenizer_path))

    @arrow_udf("string")
    def decode_udf(packed: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(packed)

    return df.withColumn("decoded", decode_udf(coalesce("token_ids", lit(b""))))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and SHA-256 digests of the ids and decoded text."""
    path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    return encode(read_documents(spark, data_dir), path, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
