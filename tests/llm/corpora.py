"""Sample texts for the corpus tests. All are synthetic, including the corrupted and abusive ones."""

import os
import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.helpers import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "It's  two spaces,   three.  \n\nAnd a break \n next\r\nline  ",
    "ÉCOLE École école İstanbul ΣΟΦΟΣ straße ﬁn e\u0301 \u0301x",
    "数据 处理,テスト。🙂 👨\u200d👩\u200d👧 \U00011de0 \u0558",
    "no\u00a0break \u00a0em\u2003space \u3000wide \x85next \x1cfile\x00null\x7f",
    "<|endoftext|> a <|endoftext|>b.<|startoftext|> <|ENDOFTEXT|>  <|endoftext|>",
    "3.14, 1,000. we'll 'S 've x.y,z...!!! a.'s",
    "a" * 5_000,
    "-" * 3_000 + " " * 500 + "\n" * 500,
]


def words(
    count: int, seed: int = 0, syllables: str = "ka to mi ra su ne lo vi da pe"
) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(count)
    ]


def prose(count: int, seed: int = 0, **style: str) -> str:
    return " ".join(words(count, seed, **style))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of the texts, with sequential IDs starting at 0."""
    return frame(spark, DOCUMENT_SCHEMA, enumerate(texts)).repartition(3)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def encode_with_library(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
