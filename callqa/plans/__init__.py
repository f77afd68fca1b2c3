"""Jobs: each reads the audit tables under a root folder and returns a DataFrame."""
