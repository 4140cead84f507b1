"""Generic jobs for inspecting, loading, copying and querying tables."""
