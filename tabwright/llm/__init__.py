"""Operators that turn crawled pages and raw documents into training data for language models.

Each module implements one operator; `jobs` applies them to stored tables. Nothing outside this
package depends on it.
"""
