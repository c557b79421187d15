"""What all other packages run on: the session, the shared file system and scratch space."""
