"""Operators that prepare a training corpus: audits, filters, deduplication,
tokenisation and conversation building over tables of documents and pages."""
