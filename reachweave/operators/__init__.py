"""Graph operators over edge tables. All their I/O is confined to the workspace."""
