"""Track analytics derived from fixes: legs, stops, port calls, zone visits, encounters and traffic."""
