"""Main-text extraction from web pages using gradient-boosted trees to classify DOM nodes."""
