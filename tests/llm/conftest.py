from base64 import b64decode
from pathlib import Path

import pytest
import tiktoken

from carelake.llm.queries import BYTE_PAIR_RANKS
from tests.conftest import require_env_folder

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return require_env_folder("TOKENIZER_DIR")


@pytest.fixture(scope="session")
def library_encoding(tokenizer_dir) -> tiktoken.Encoding:
    lines = map(
        bytes.split, (tokenizer_dir / BYTE_PAIR_RANKS).read_bytes().splitlines()
    )
    return make_tiktoken_encoding(
        {b64decode(token): int(rank) for token, rank in lines}
    )
