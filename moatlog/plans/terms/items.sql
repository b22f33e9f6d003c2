-- The trimmed items of comma-separated text.
{present(list_transform(string_split($1, ','), lambda piece: trim(piece, ' ')))}
