"""File sources and sinks. Every read passes an explicit schema; partition values are typed by it."""
