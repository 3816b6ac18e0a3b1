"""Tests for the corpus operators. All texts, pages and chats are synthetic."""
