"""Pipeline jobs that turn raw change history into published predictions, using DataFrames and a warehouse."""
