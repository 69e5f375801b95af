"""Column expressions shared by the operators; all built-in Spark functions."""

from cardwise.functions.cards import card_key, card_status, is_valid_card
from cardwise.functions.dates import calendar_date, month_start
from cardwise.functions.shops import shop_key

__all__ = ["card_key", "card_status", "is_valid_card", "calendar_date", "month_start", "shop_key"]
