"""Plain Python reference implementation that applies the calls sequentially."""

from __future__ import annotations

USER_FIELDS = ("username", "email", "password_hash")


def _get_non_null_fields(values: dict, fields) -> dict:
    return {field: values[field] for field in fields if values.get(field) is not None}
