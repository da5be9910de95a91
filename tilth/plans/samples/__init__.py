"""Import, replicate statistics and validation for plant samples taken in the field."""
