"""Small test corpora. All texts, including the junk and the insults, are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo é ün".split()
_VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES[:6]] for a in _SYLLABLES for b in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]

# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMN_NAMES = (
    "id row hash content sha256 place sketch component group label draw score kept piece length "
    "held_out main_text scored shard trip verdict _salt _key_hash"
).split()


def words(draw, n):
    return draw.choices(_VOCABULARY, _ZIPF_WEIGHTS, k=n)


def prose(draw, n):
    """Generate about `n` words grouped into sentences."""
    sentences = [
        " ".join(words(draw, 9)).capitalize() + "." for _ in range(max(n // 9, 1))
    ]
    return " ".join(sentences)


def junk(draw, n):
    """Generate about `n` words of low-quality text in a randomly chosen style."""
    sampled_words = words(draw, n)
    return draw.choice(
        [
            " | ".join(sampled_words),
            "### ".join(sampled_words),
            "!! ".join(sampled_words).upper(),
            " ".join(sampled_words[:1] * n),
        ]
    )


def inject_insults(draw, text, insults):
    """Insert `insults` at random positions in `text`: about one per 30 words, and at least two."""
    tokens = text.split(" ")
    for _ in range(2 + len(tokens) // 30):
        tokens.insert(draw.randrange(len(tokens)), draw.choice(insults))
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One\tTWO\nthree",
    "no break and wide　spaces \x1c\x85 stay in words",
    "ÉCOLE école İstanbul ΣΟΦΟΣ é 字字 \U0001f600 nul\x00byte",
    "it's  <|endoftext|> they'RE<|startoftext|>x 1234 a\n\n b.  \n",
    "x" * 20_000,
    "again and " * 3000,
    prose(random.Random(0), 30_000),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return split_words((text or "").encode().lower().decode())


def make_documents_table(texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def make_documents_df(spark, texts, ids=None):
    """Create a documents DataFrame with three partitions. Ids default to 0, 1, 2 and so on."""
    return spark.createDataFrame(make_documents_table(texts, ids)).repartition(3)


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")


def read_sample_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_corpus(folder, texts, quality=(), toxic=()):
    """Write a corpus with colliding columns, labels for the first texts and one page per text."""
    docs = make_documents_table(texts)
    label_columns = {
        "quality": pa.array(quality, pa.int32()),
        "toxic": pa.array(toxic, pa.int32()),
    }
    tables = {
        "documents": docs,
        "labels": pa.table({"doc_id": docs["doc_id"][: len(quality)], **label_columns}),
        "pages": pa.table(
            {"page_id": docs[0], "url": docs[0].cast(pa.string()), "html": docs[1]}
        ),
    }
    for name, table in tables.items():
        for column_name in COLLIDING_COLUMN_NAMES:
            table = table.append_column(column_name, pa.repeat("mine", len(table)))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(data_dir, sql):
    """Run a DuckDB query on the documents in `data_dir`. Fails rather than spilling to disk."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()
