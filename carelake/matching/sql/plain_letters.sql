-- The arguments with which `translate` gives a text's plain form.
'abcdefghijklmnopqrstuvwxyz .,', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
