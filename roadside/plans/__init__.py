"""Jobs: read-only reports over a source root, and stateful jobs over a lake."""
