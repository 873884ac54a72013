"""Settings of the top-items job: where to read, where to write, and the cut."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Rank cut used when the settings give none.
DEFAULT_TOP_N = 10


@dataclass(frozen=True)
class TopItemsSettings:
    """Input detections path, output ranking path, optional locations path and the cut ``top_n``.

    ``top_n <= 0`` means no cut: the full ranking is written.
    """

    input_path: str
    output_path: str
    top_n: int = DEFAULT_TOP_N
    locations_path: str | None = None

    @classmethod
    def from_mapping(cls, values: Mapping[str, object]) -> TopItemsSettings:
        """Build from a mapping with ``input_path``, ``output_path`` and optional ``top_n``,
        ``locations_path``. A missing or empty ``top_n`` means 10; a non-integer one fails.
        """
        missing = [k for k in ("input_path", "output_path") if not values.get(k)]
        if missing:
            raise ValueError("settings missing: " + ", ".join(missing))
        raw_n = values.get("top_n")
        if raw_n is None or (isinstance(raw_n, str) and not raw_n.strip()):
            top_n = DEFAULT_TOP_N
        elif isinstance(raw_n, bool):
            raise ValueError(f"top_n must be an integer, got {raw_n!r}")
        else:
            try:
                top_n = int(str(raw_n).strip())
            except ValueError as exc:
                raise ValueError(f"top_n must be an integer, got {raw_n!r}") from exc
        locations = values.get("locations_path") or None
        return cls(
            input_path=str(values["input_path"]),
            output_path=str(values["output_path"]),
            top_n=top_n,
            locations_path=str(locations) if locations else None,
        )
