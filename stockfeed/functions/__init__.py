"""Column expressions: pure built-in Spark functions, evaluated inside whole-stage codegen."""

from stockfeed.functions.codes import code_key, lenient_key, parent_sku, size_sku, slot_suffix
from stockfeed.functions.dates import season_sort_date
from stockfeed.functions.stock import net_quantity, size_in_stock
from stockfeed.functions.text import feed_line, price_text, strip_line_endings

__all__ = [
    "code_key", "lenient_key", "parent_sku", "size_sku", "slot_suffix", "season_sort_date",
    "net_quantity", "size_in_stock", "feed_line", "price_text", "strip_line_endings",
]
