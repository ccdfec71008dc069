"""Tokenizer file loading. Files are read on the driver and their contents sent to executors."""

import os
from pathlib import Path


def read_tokenizer(file: str, folder: str | None = None) -> bytes:
    """Read `file` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {file}, or set TOKENIZER_DIR")
    return Path(folder, file).read_bytes()
