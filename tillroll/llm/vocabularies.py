"""Locate the vocabulary files of public tokenizers."""

import os
from pathlib import Path


def resolve_vocabulary_path(name: str) -> Path:
    """Resolve ``name`` against the ``TOKENIZER_DIR`` directory, unless it is an absolute path.

    The file is read on the driver and its contents ship with the job, so executors need no copy.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)
