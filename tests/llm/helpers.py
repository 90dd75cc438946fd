"""Synthetic documents and pure-Python reference implementations for the tests."""

import random
import struct
import zlib
from functools import cache

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from shelfmate.llm.queries import WORD_VOCABULARY_FILE
from shelfmate.llm.tokens import get_vocabulary_path
from tests.helpers import table

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "rank",
    "winner",
    "fingerprint",
    "text_sha256",
    "token_ids",
    "score",
    "quality",
    "shard",
    "root",
    "length",
    "start",
    "verdict",
    "host",
    "resource",
    "a.b",
    "with `space`",
    "stretch",
    "tiebreak",
    "digest",
    "depth",
    "node",
    "index",
    "measured",
    "kept",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "It's 'll 're'd ''s they've  DON'T\r\n\r\n",
    "J\u030c e\u0301 İ ΟΔΟΣ ß ǅ 漢字かな 🙂👩‍👩‍👧 ²½٣",
    "no\u00a0break\u2003em\u0085next\x1c\x00\ufeff",
    "<|endoftext|> a.b,c. d.. e,, 1.5",
    "z" * 5000,
]


def made_up_prose(seed, n_words=120):
    rng = random.Random(seed)
    syllables = (
        "an ber co da en fi gor hu is ja ke lo mu ne or pa qui re sto tu".split()
    )
    words = [
        (
            rng.choice(["the", "of", "and", "a", "to"])
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[n : n + 12]).capitalize() + "." for n in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 3]) for n in range(0, len(sentences), 3)
    )


def make_edge_case_records():
    """Return rows with edge-case, very long and null texts, null and extreme ids, and duplicates."""
    texts = [
        *EDGE_CASE_TEXTS,
        made_up_prose(0, 30_000),
        *map(made_up_prose, range(1, 9)),
    ]
    records = list(enumerate(texts, 1))
    records += [(None, made_up_prose(1)), (None, made_up_prose(20)), (None, None)]
    records += [(-(2**63), made_up_prose(21)), (2**63 - 1, made_up_prose(2))]
    return [*records, records[12], records[12], (records[13][0], made_up_prose(22))]


def make_df_with_conflicting_columns(spark, records, ddl="doc_id bigint, text string"):
    extra_ddl = "".join(
        f", `{name.replace('`', '``')}` string" for name in CONFLICTING_COLUMNS
    )
    return table(
        spark, [(*record, *CONFLICTING_COLUMNS) for record in records], ddl + extra_ddl
    ).repartition(3)


def sample(data_root, name, *columns, scale="sf0.01"):
    arrow_table = pq.read_table(
        f"{data_root}/{scale}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


@cache
def library_tokenizer(name=WORD_VOCABULARY_FILE):
    return Tokenizer.from_file(get_vocabulary_path(name))


def reference_token_ids(text, eos_id, name=WORD_VOCABULARY_FILE):
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def classes_of(edges):
    """Map each node in ``edges`` to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        src_component = components.setdefault(src, {src})
        dst_component = components.setdefault(dst, {dst})
        if src_component is not dst_component:
            src_component |= dst_component
            components.update(dict.fromkeys(dst_component, src_component))
    return components


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
