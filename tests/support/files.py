"""Helper for writing test input files."""

from collections.abc import Mapping
from pathlib import Path


def write_files(base_dir: Path, contents: Mapping[str, bytes]) -> str:
    """Write each file to its relative path under `base_dir` and return the directory path."""
    for relative_path, content in contents.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(content)
    return str(base_dir)
