"""Prepare a text corpus for language-model training: scanning, filtering, deduplication, mixing and packing.

Document operators take a DataFrame with `doc_id` and `text`, plus `lang` and `source` where needed.
Extra columns never affect them, regardless of name. Nothing else in the library depends on this package.
"""
