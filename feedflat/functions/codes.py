"""Coded elements, flags and the transaction reclassification rules.

A coded element is read as ``struct<_code, _VALUE>``: the ``code`` attribute and
the element text. All functions return Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflat.functions.text import strip_ws


def code_of(coded: Column) -> Column:
    """The code attribute; null when the element or the attribute is absent."""
    return coded["_code"]


def description_of(coded: Column) -> Column:
    """The element text when the element has its code attribute ('' when the
    text is empty), else null."""
    return F.when(coded["_code"].isNotNull(), F.coalesce(coded["_VALUE"], F.lit("")))


def text_of(coded: Column) -> Column:
    """Element text whether or not the code attribute exists; '' when empty,
    null when the element is absent."""
    return F.when(coded.isNotNull(), F.coalesce(coded["_VALUE"], F.lit("")))


def code_description_pair(coded: Column) -> tuple[Column, Column]:
    """Extract pair columns: ('' , '') for an absent element, (code, '') without text."""
    return F.coalesce(code_of(coded), F.lit("")), F.coalesce(description_of(coded), F.lit(""))


def qualified_flag(text: Column) -> Column:
    """``N`` only when the text is exactly ``False``; anything else is ``Y``."""
    return F.when(F.coalesce(text, F.lit("")) == "False", F.lit("N")).otherwise(F.lit("Y"))


EXCHANGE_CODE = "1035EP"
EXCHANGE_YES = "Policy is a 1035 Exchange"
EXCHANGE_NO = "Policy is not a 1035 Exchange"


def exchange_flag(trans_cd: Column) -> tuple[Column, Column]:
    """(flag, description): ``Y`` for a 1035 exchange code, else ``N``."""
    is_exchange = F.coalesce(trans_cd == EXCHANGE_CODE, F.lit(False))
    return (
        F.when(is_exchange, F.lit("Y")).otherwise(F.lit("N")),
        F.when(is_exchange, F.lit(EXCHANGE_YES)).otherwise(F.lit(EXCHANGE_NO)),
    )


FUND_WIDTH = 8


def zero_pad(code: Column, width: int = FUND_WIDTH) -> Column:
    """Left-pad with zeros to ``width`` characters, never truncating; an absent
    or empty code becomes all zeros."""
    c = F.coalesce(code, F.lit(""))
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), F.lit("0"))


# Reclassification rules, first match wins: (raw code, the condition's inputs,
# new code, new description).
PP_CODE, PP_PAYMENT_TYPE, PP_QUALIFIED = "PP", "New Money", "True"
PP_NEW_CODE, PP_NEW_DESC = "PP - TRUE - NEW MONEY", "Premium - True - New Money"
SYWD_CODE, SYWD_REQUEST_TYPE = "SYWD", "RMD"
SYWD_NEW_CODE, SYWD_NEW_DESC = "SYWD-RDM", "SYWD-RDM"


def reclassify_transaction(
    raw_code: Column,
    raw_desc: Column,
    payment_type_text: Column,
    qualified_text: Column,
    request_type_text: Column,
) -> tuple[Column, Column]:
    """(code, description) after the fixed rules.

    * ``PP`` with payment type ``New Money`` and qualified ``True`` (both
      compared after stripping white space) becomes a new-money premium;
    * ``SYWD`` with request type exactly ``RMD`` becomes ``SYWD-RDM``;
    * anything else keeps its code and text.
    """
    is_pp = (
        (raw_code == PP_CODE)
        & (strip_ws(payment_type_text) == PP_PAYMENT_TYPE)
        & (strip_ws(qualified_text) == PP_QUALIFIED)
    )
    is_sywd = (raw_code == SYWD_CODE) & (request_type_text == SYWD_REQUEST_TYPE)
    is_pp = F.coalesce(is_pp, F.lit(False))
    is_sywd = F.coalesce(is_sywd, F.lit(False))
    code = F.when(is_pp, F.lit(PP_NEW_CODE)).when(is_sywd, F.lit(SYWD_NEW_CODE)).otherwise(raw_code)
    desc = (
        F.when(is_pp, F.lit(PP_NEW_DESC))
        .when(is_sywd, F.lit(SYWD_NEW_DESC))
        .otherwise(F.coalesce(raw_desc, F.lit("")))
    )
    return code, desc
