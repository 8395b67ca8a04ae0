"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "İstanbul, ÉCOLE école  é, क़! ΟΔΟΣ. 日本語のテキスト。 😀😀 \x00\x1f",
    "it's  <|endoftext|>  they'll<|startoftext|>go\n\n\nNow 12,345.6 <|endoftext|",
    "same " * 130,
    "x" * 3000,
]


def generate_words(seed, count, vocab_size=5000):
    """Generate random words. Repeats are rare unless the vocabulary is small."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_overlapping_texts(seed, count, passage_words=60, vocab_size=5000):
    """Generate texts that mix slices of shared passages with random words, plus duplicates of the first three."""
    rng = random.Random(seed)
    passages = [
        generate_words(rng.random(), passage_words * 2, vocab_size) for _ in range(5)
    ]
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(passage_words)
            words += rng.choice(passages)[
                start : start + rng.randrange(2 * passage_words)
            ]
            words += generate_words(
                rng.random(), rng.choice([0, 1, passage_words // 2]), vocab_size
            )
        texts.append(
            "".join(word + rng.choice([" ", " ", " ", "\n", " \t "]) for word in words)
        )
    return texts + texts[:3]


def make_documents(spark, texts, ids=None, num_partitions=3):
    """Create a documents DataFrame with the given IDs, or sequential IDs starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}
