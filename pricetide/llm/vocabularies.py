"""Load vocabulary files for public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from `folder`, which defaults to the `TOKENIZER_DIR` environment variable.

    The file only needs to exist on the driver. Operators send its contents to the executors.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name).read_bytes()
