"""Operators that turn raw documents, web pages and chats into training data for language models."""
