"""Reading and writing: input tables, CSV, versioned outputs, model artifacts and scratch space."""
