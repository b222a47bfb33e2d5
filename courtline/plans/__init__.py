"""Jobs over a landing folder: each takes a session and the folder holding the landing tables."""
