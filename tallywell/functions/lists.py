"""Counts and 0/1 flags for multi-select answers, stored as ';'-delimited options and free text."""

from tallywell.functions.sql import literal, literals

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def tokens(answer: str) -> str:
    """Split an answer into untrimmed tokens, keeping empty ones."""
    return f"split({answer}, ';', -1)"


def join_options(options: str) -> str:
    """Join an array's non-null elements into a ';'-delimited answer."""
    return f"array_join({options}, ';')"


def token_count(answer: str) -> str:
    return f"(1 + octet_length({answer}) - octet_length(replace({answer}, ';', '')))"


def contains_text(answer: str, *phrases: str) -> str:
    """Flag answers that contain any of the phrases as a substring (case-sensitive)."""
    return (
        "int("
        + " OR ".join(f"contains({answer}, {literal(phrase)})" for phrase in phrases)
        + ")"
    )


def contains_keyword(answer: str, *keywords: str) -> str:
    """Flag answers that contain any of the keywords as a substring (case-insensitive)."""
    return contains_text(f"lower({answer})", *(keyword.lower() for keyword in keywords))


def has_token(answer: str, *options: str) -> str:
    """Flag answers with a token equal to any of the options. The whole answer is trimmed, not each token."""
    trimmed = f"btrim({answer}, {literal(WHITE_SPACE)})"
    return f"int(arrays_overlap({tokens(trimmed)}, array({literals(options)})))"


def equals_option(answer: str, option: str) -> str:
    """Flag answers that exactly match the option."""
    return f"int({answer} = {literal(option)})"
