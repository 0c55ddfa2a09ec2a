"""Row content hashing."""

from collections.abc import Sequence


def content_hash(text_columns: Sequence[str]) -> str:
    """Return the SHA-256 of the columns as a JSON array, which preserves positions and distinguishes null from ''."""
    return f"sha2(to_json(array({', '.join(text_columns)})), 256)"
