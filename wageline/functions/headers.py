"""Header normalisation: published header text -> canonical snake-case column name.

These work on column *names* (schema metadata), never on row data.
"""

from __future__ import annotations

import re

from wageline.schemas import HEADER_ALIASES

_NOT_KEPT = re.compile(r"[^A-Za-z0-9\s]")
_SPACE_RUN = re.compile(r"\s+")


def clean_header_name(header: str) -> str:
    """Snake-case one header: keep ASCII letters, digits and white space;
    strip; each white-space run becomes one ``_``; lower-case.

    ``Job Title (as of 12/31/21)`` -> ``job_title_as_of_123121``; ``_id`` -> ``id``.
    """
    kept = _NOT_KEPT.sub("", header)
    return _SPACE_RUN.sub("_", kept.strip()).lower()


def clean_header_names(headers, aliases=None) -> list[str]:
    """The clean names of one file's headers, given in file order.

    After snake-casing, the first name starting with ``job_title`` becomes
    ``job_title``; then ``aliases`` apply. Two headers of one file that end
    with the same name are an error, since the file could not be read by name.
    """
    aliases = HEADER_ALIASES if aliases is None else aliases
    names = [clean_header_name(h) for h in headers]
    for i, name in enumerate(names):
        if name.startswith("job_title"):
            names[i] = "job_title"
            break
    names = [aliases.get(n, n) for n in names]
    seen: dict[str, str] = {}
    for header, name in zip(headers, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {header!r} both clean to {name!r}")
        seen[name] = header
    return names


def map_headers(headers, aliases=None) -> dict[str, str]:
    """Each of one file's headers with its clean name."""
    return dict(zip(headers, clean_header_names(headers, aliases)))
