"""Jobs: each function reads the panel's tables from a folder and returns one result DataFrame."""
