"""SQL expressions for recoding, scoring and bucketing individual answers."""

from collections.abc import Collection, Mapping, Sequence

from tallywell.functions.sql import literal, literals, quote


def recode(answer: str, codes: Mapping, on_unmapped: str = "null") -> str:
    """Map answers to codes. An unmapped answer becomes ``null``, raises an ``error`` or is unchanged (``keep``)."""
    else_expr = {
        "null": "NULL",
        "keep": answer,
        "error": f"if({answer} IS NULL, NULL, raise_error(concat('Unmapped answer: ', {answer})))",
    }[on_unmapped]
    when_clauses = " ".join(
        f"WHEN {literal(value)} THEN {literal(code)}" for value, code in codes.items()
    )
    return f"CASE {answer} {when_clauses} ELSE {else_expr} END" if codes else else_expr


def ordinal_encode(answer: str, categories: Sequence[str]) -> str:
    """Encode an answer as its 0-based index in ``categories``, or null if it is not listed."""
    return recode(answer, {value: code for code, value in enumerate(categories)})


def ordinal_decode(code: str, categories: Sequence[str]) -> str:
    """Map a 0-based index back to its category; the inverse of ``ordinal_encode``."""
    return f"get(array({literals(categories)}), {code})"


def scale_score(
    items: Sequence[str], answers: Sequence[str], reversed_items: Collection[str] = ()
) -> str:
    """Sum the ordinal codes of the items' answers, reverse-scoring ``reversed_items``.

    Null and unrecognised answers score 0.
    """
    score_exprs = [
        f"if({quote(item)} <=> {literal(answer)}, {code}, 0)"
        for item in items
        for code, answer in enumerate(
            answers[::-1] if item in reversed_items else answers
        )
        if code
    ]
    return "(" + " + ".join(score_exprs or ["0"]) + ")"


def parse_integer(text: str) -> str:
    """Parse the integer part of a plain decimal such as '956' or '956.0'; return null for any other text."""
    decimal_pattern = literal(r"\A[0-9]{1,9}(\.[0-9]+)?\z")
    return f"if({text} RLIKE {decimal_pattern}, try_cast(substring_index({text}, '.', 1) AS int), NULL)"


def truncate_to_bigint(value: str) -> str:
    """Truncate a double toward zero; return null if the result does not fit in a 64-bit integer."""
    return f"if({value} < {literal(2.0**63)}, try_cast({value} AS bigint), NULL)"


def bucket(value: str, boundaries: Sequence[int], valid_range: tuple[int, int]) -> str:
    """Return the bucket number (1 plus the number of boundaries at or below the value), or null if out of range."""
    count_expr = " + ".join(f"int({value} >= {boundary})" for boundary in boundaries)
    return f"if({value} BETWEEN {valid_range[0]} AND {valid_range[1]}, 1 + {count_expr}, NULL)"


def argmax(values: Sequence[str]) -> str:
    """Return the 0-based index of the largest value, choosing the first on ties."""
    values_sql = ", ".join(values)
    return f"int(array_position(array({values_sql}), greatest({values_sql})) - 1)"


def softplus(value: str) -> str:
    """Compute ln(1 + exp(value)) without overflow."""
    return f"(({value} + abs({value})) / 2 + log1p(exp(-abs({value}))))"
