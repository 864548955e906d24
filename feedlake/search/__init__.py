"""Search and similarity over product names and the gold search text."""
