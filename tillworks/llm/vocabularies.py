"""Read vocabulary files for pretrained tokenizers."""

import os
from pathlib import Path


def read_vocabulary(path: str) -> str:
    """Read a local vocabulary file, resolving a bare filename against ``TOKENIZER_DIR``.

    The contents are serialized with the tasks, so executors do not need access to the file.
    """
    base_dir = "" if os.path.dirname(path) else os.environ["TOKENIZER_DIR"]
    return Path(base_dir, path).read_text(encoding="utf-8")
