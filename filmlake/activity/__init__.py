"""Apply the call log to accounts, bookmarks, votes and search history."""
