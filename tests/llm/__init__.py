"""Tests for the corpus operators. All texts, chats, pages and questions are synthetic."""
