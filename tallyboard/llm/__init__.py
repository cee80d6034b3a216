"""Prepare text corpora for language-model training: extract, filter, deduplicate and pack.

Each operator takes DataFrames and returns a DataFrame. Nothing else in the library imports this
package, so it can be left out of an installation.
"""
