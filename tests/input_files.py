"""Input files that tests write for themselves."""

import gzip
import os


def write_file(path: str, data: bytes, compressed: bool = False) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(gzip.compress(data) if compressed else data)
    return path
