"""Schema-generic DataFrame operators."""

from linework.operators.aggregate import average, average_by, sum_by
from linework.operators.approx import (approx_distinct, approx_quantile,
                                       frequent_items, misra_gries)
from linework.operators.combine import (bucket_of_file, bucketed_join, fits_broadcast,
                                        hash_join, lookup_join, measured_size,
                                        merge_by_key, salted_join, shuffle_join,
                                        write_bucketed)
from linework.operators.history import as_of_join, split_periods, value_periods
from linework.operators.latest import latest_by
from linework.operators.project import extract_field, key_by
from linework.operators.sort import (partial_sort, secondary_sort,
                                     sorted_groups, total_sort, with_layout)
from linework.operators.text import tokenize, word_count
from linework.operators.topk import top_k, top_k_per_group

__all__ = [
    "approx_distinct", "approx_quantile", "as_of_join", "average", "average_by", "bucket_of_file",
    "bucketed_join", "extract_field", "fits_broadcast", "frequent_items", "hash_join",
    "key_by", "latest_by", "lookup_join", "measured_size", "merge_by_key", "misra_gries", "partial_sort",
    "salted_join", "secondary_sort", "shuffle_join", "sorted_groups", "split_periods", "sum_by",
    "tokenize", "top_k", "top_k_per_group", "total_sort", "value_periods",
    "with_layout",
    "word_count", "write_bucketed",
]
