"""Operators that turn crawled pages, documents and logged chats into training data."""
