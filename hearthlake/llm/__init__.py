"""Prepare text corpora for language model training.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`. They handle
edge cases consistently, and each operator's docstring describes the effect on its output:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* A null `doc_id` is preserved and sorts last when IDs are compared.
* Every input row gets its own result, including duplicate rows.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. Operators that pass them through overwrite any that collide with output columns.

Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only reruns that executor's tasks.
"""
