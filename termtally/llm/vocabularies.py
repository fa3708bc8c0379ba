"""Read public tokenizer vocabulary files for distribution to executors."""

import base64
import os
from pathlib import Path

from termtally.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def read_bytes(file: str) -> bytes:
    """Read a vocabulary file as bytes. Relative paths resolve against ``$TOKENIZER_DIR``."""
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
    if not path.is_file():
        raise InputError(
            f"no vocabulary at {path}; give a full path or set {TOKENIZER_DIR_ENV_VAR}"
        )
    if path.stat().st_size > MAX_FILE_BYTES:
        raise InputError(f"{path} is too large to send to every executor")
    return path.read_bytes()


def read_vocabulary(file: str) -> str:
    """Read a vocabulary file as UTF-8 text."""
    return read_bytes(file).decode()


def read_ranks(file: str) -> dict[bytes, int]:
    """Read the merge ranks from a tiktoken file."""
    entries = map(str.split, read_vocabulary(file).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}
