"""Reading and writing: input tables, text folders, scratch space and stored results."""
