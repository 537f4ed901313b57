SELECT * FROM ${maintain_bookmarks}
