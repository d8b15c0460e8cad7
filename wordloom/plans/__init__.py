"""Jobs: one function per query, each taking a session and the input folder."""
